"""Tests for name matching and approximate reports, checked against plain Python results on the sample tables."""

import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

from karvan.operators import names
from karvan.queries import audit, audit_sql, deliveries, deliveries_sql
from tests.comparing import assert_rows, to_sorted_rows, run_sql


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def cleaned(name):
    return "".join(char for char in name.strip() if unicodedata.category(char) != "Cf")


def match_key(name):
    return unicodedata.normalize("NFKC", cleaned(name)).lower().replace(" ", "")


def test_normalize_names(spark, data_dir):
    columns = {
        "stg_deliveries": ["product_name", "distributor_name", "factory_name"],
        "dim_product": ["title", "title_en"],
        "dim_distributor": ["title"],
    }
    raw = {
        row[column]
        for name in columns
        for row in table(data_dir, name)
        for column in columns[name]
    } - {None}
    forms = ("NFC", "NFD", "NFKC", "NFKD")
    assert_rows(
        deliveries.normalize_names(spark, data_dir),
        [
            (
                n,
                cleaned(n),
                *(unicodedata.normalize(form, cleaned(n)) for form in forms),
                match_key(n),
            )
            for n in raw
        ],
    )


def test_unresolved_delivery_names(spark, data_dir):
    expected = []
    for dimension in ("product", "distributor"):
        titles = {
            row[f"{dimension}_id"]: row["title"] or ""
            for row in table(data_dir, f"dim_{dimension}")
        }
        quantities_by_name = defaultdict(list)
        for row in table(data_dir, "stg_deliveries"):
            quantities_by_name[(row[f"{dimension}_name"] or "").rstrip(" ")].append(
                row["delivered_quantity"] or 0
            )
        for name, qtys in quantities_by_name.items():
            match_count = sum(
                bool(name) and title.rstrip(" ") == name for title in titles.values()
            )
            candidate_ids = [
                key
                for key, title in titles.items()
                if match_key(title) == match_key(name) != ""
            ]
            if match_count != 1:
                expected.append(
                    (
                        dimension,
                        name,
                        match_count,
                        len(qtys),
                        sum(qtys),
                        min(candidate_ids, default=None),
                    )
                )
    assert_rows(deliveries.unresolved_delivery_names(spark, data_dir), expected)


def test_resolve_products_prefers_id_match_and_breaks_name_ties_by_lowest_id(frame):
    products_df = frame(
        "dim_product",
        [(1, None, "2"), (2, None, " Zinc\t"), (3, None, "Zinc"), (4, None, " ")],
    )
    identifiers = ["2", "2", "Zinc", "zinc", " Zinc", "", "02", None]
    assert_rows(
        names.resolve_products(
            frame("identifier string", zip(identifiers)), products_df
        ),
        [
            ("2", 2, "id"),
            ("Zinc", 2, "name"),
            *((text, None, "none") for text in ("zinc", " Zinc", "", "02")),
        ],
    )


def test_labels_fall_back_to_product_id(frame):
    products_df = frame("dim_product", [(1, " روی ", None), (2, "\t", "Zinc")])
    labelled_df = names.with_product_labels(
        frame("product_id bigint", [(1,), (2,), (3,)]), products_df
    )
    assert_rows(labelled_df, [(1, "روی", "1"), (2, "2", "Zinc"), (3, "3", "3")])


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = to_sorted_rows(run_sql(audit_sql.EXACT_SOURCE_CARDINALITY, data_dir))
    for approx, exact in zip(
        to_sorted_rows(audit.approx_source_cardinality(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx[:3] == exact[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx[3:], exact[3:])
        )


def test_delivery_quantiles_are_within_rank_tolerance(spark, data_dir):
    quantities = defaultdict(list)
    for product, _, month, quantity in to_sorted_rows(
        run_sql(deliveries_sql.RESOLVE_DELIVERY_KEYS, data_dir)
    ):
        if 140310 <= month <= 140403:
            quantities[product].append(quantity)
    actual = to_sorted_rows(deliveries.approx_delivery_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (product, len(quantities[product])) for product in sorted(quantities)
    ]
    for product, count, *quantiles in actual:
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(quantities[product]), 1)
                if value == quantile
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
