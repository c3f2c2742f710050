"""Test manifests against reference Merkle trees built in pure Python. The modified documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, TableNotFoundError
from karvan.llm import merkle, queries
from karvan.llm.merkle import ManifestLayout, Manifest, compute_root_from_proof
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows
from tests.llm import plain


def assert_proofs_match_reference(docs, path, fan_out=16) -> Manifest:
    manifest = Manifest.build(docs, str(path), ManifestLayout(fan_out=fan_out))
    actual = [
        (*row[:4], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        plain.merkle_proofs(docs.collect(), fan_out), key=repr
    )
    return manifest


@pytest.mark.parametrize("fan_out", [3, 16])
def test_proofs_match_reference_at_boundary_group_sizes(documents, tmp_path, fan_out):
    sources = [None, "", "B", "a", "￮", "😀", *(f"site{i}" for i in range(11))]
    sizes = [
        1,
        2,
        fan_out - 1,
        fan_out,
        fan_out + 1,
        fan_out**2,
        fan_out**2 + 1,
    ] + [1] * 10
    rows = [
        (-i * 7, f"text {i}", source)
        for source, size in zip(sources, sizes)
        for i in range(size)
    ]
    manifest = assert_proofs_match_reference(
        documents(rows).repartition(3), tmp_path, fan_out
    )
    assert_rows(
        manifest.proofs().select(compute_root_from_proof("leaf", "proof")).distinct(),
        [(manifest.root,)],
    )
    assert {row.source for row in manifest.subroots().collect()} == set(sources)


def test_single_leaf_is_root(documents, tmp_path):
    manifest = assert_proofs_match_reference(documents([(10, "é", None)]), tmp_path)
    assert manifest.root == plain.sha256("2:10", "-", "2:en", "1:1", "2:é")


def test_skewed_source_is_spread_across_partitions(shuffling_spark, tmp_path):
    source = "if(id % 3 = 0, 'hot', string(id % 100)) AS source"
    docs = shuffling_spark.range(12_000).selectExpr(
        "-id AS doc_id", source, "'en' AS lang", "1 n_chars", "'x' AS text"
    )
    manifest = assert_proofs_match_reference(docs, tmp_path)
    partition_counts = (
        manifest.proofs()
        .groupBy(F.spark_partition_id())
        .agg(F.count("subroot"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 2_000


def test_stored_manifest_detects_modified_missing_and_added_rows(
    spark, documents, tmp_path
):
    rows = [(i, f"Text {i}", f"site{i % 3}") for i in range(60)]
    Manifest.build(documents(rows), str(tmp_path))
    manifest = Manifest(spark, str(tmp_path))
    modified = documents(
        [
            (0, "text 0", "site0"),
            (1, "Text 1", "moved"),
            (3, None, "site0"),
            *rows[4:],
            rows[9],
            (70, ""),
        ]
    )

    results = {row.doc_id: row for row in manifest.verify(modified).collect()}
    assert len(results) == 60
    assert [doc_id for doc_id in range(60) if not results[doc_id].verified] == [
        0,
        1,
        2,
        3,
    ]
    node = plain.merkle_leaf(0, "site0", "en", 6, "text 0")
    for left_siblings, right_siblings in results[0].proof:
        node = plain.sha256(left_siblings, node, right_siblings)
    assert (results[0].folded_root, results[2].folded_root) == (node, None)

    replaced = [
        (doc_id, *counts) for doc_id in (0, 1, 3) for counts in ((1, 0), (0, 1))
    ]
    assert_rows(
        manifest.differences(modified).drop("leaf"),
        [*replaced, (2, 1, 0), (9, 1, 2), (70, 0, 1)],
    )


def test_revision_matches_full_rebuild_and_reports_changes(
    documents, tmp_path, monkeypatch
):
    unchanged = [(i, f"Text {i}", f"site{i % 3}") for i in range(10, 70)]
    old = [
        (1, "a", "site0"),
        (2, "b", "site0"),
        (3, "c", "shut"),
        (3, "c", "shut"),
        (4, "d", None),
        (None, "e", ""),
    ]
    new = [
        (1, "A", "site0"),
        (2, "b", "site1"),
        (4, "d", None),
        (4, "d", None),
        (5, None, "opened"),
        (None, "E", ""),
    ]
    first = Manifest.build(documents(unchanged + old), f"{tmp_path}/first")
    second = first.revise(
        f"{tmp_path}/second",
        documents(new + unchanged[:1]),
        documents([(3, ""), (999, "")]),
    )
    actual = [
        (*row[:4], list(map(tuple, row.proof))) for row in second.proofs().collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        plain.merkle_proofs(documents(unchanged + new).collect(), 16), key=repr
    )

    changes = [(3, "removed", 0, 2), (4, "added", 1, 0), (5, "added", 1, 0)]
    changes += [(doc_id, "changed", 1, 1) for doc_id in (1, 2, None)]
    assert_rows(second.changes_since(first), changes)
    assert_rows(second.changes_since(second), [])
    monkeypatch.setattr(merkle, "MAX_BROADCAST_ENTRIES", 0)
    assert_rows(second.changes_since(first), changes)

    empty = second.revise(f"{tmp_path}/empty", documents(), documents(unchanged + new))
    assert (
        empty.root,
        empty.changes_since(second).filter("change = 'removed'").count(),
    ) == (None, 65)
    with pytest.raises(ConfigurationError):
        Manifest.build(
            documents(), f"{tmp_path}/other", ManifestLayout(fan_out=2)
        ).changes_since(first)


def test_proofs_for_selected_keys_match_full_tree(documents, tmp_path):
    rows = [(i, f"Text {i}", f"site{i % 2}") for i in range(200)]
    docs = documents([*rows, rows[7], (7, "elsewhere", None), (None, "no id", "site0")])
    manifest = Manifest.build(docs, str(tmp_path), ManifestLayout(fan_out=3))
    requested_ids = [0, 7, 7, 50, 52, 199, None, 999]
    proofs = manifest.proofs_for(documents([(doc_id, "") for doc_id in requested_ids]))
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in proofs.collect()]
    expected = [
        proof
        for proof in plain.merkle_proofs(docs.collect(), 3)
        if proof[0] in requested_ids
    ]
    assert len(actual) == 8 and sorted(actual, key=repr) == sorted(expected, key=repr)
    assert manifest.proofs_for(documents()).count() == 0


def test_edge_case_rows_and_empty_table(spark, odd_documents, documents, tmp_path):
    docs = odd_documents.withColumns(
        {name: F.lit(0) for name in ("tree", "node", "position", "width", "proof")}
    )
    results = (
        assert_proofs_match_reference(docs, tmp_path / "odd").verify(docs).collect()
    )
    assert [row.verified for row in results] == [True] * docs.count()

    empty = Manifest.build(documents(), f"{tmp_path}/empty")
    assert (empty.root, empty.verify(docs).count()) == (None, 0)
    with pytest.raises(TableNotFoundError):
        Manifest(spark, str(tmp_path))
    with pytest.raises(ConfigurationError):
        ManifestLayout(fan_out=1)


def test_sample_data_verifies_against_itself(spark, data_dir):
    docs = ParquetFolder(spark, data_dir)["documents"]
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            plain.sha256(*(side for step in proof for side in step)),
            root,
            True,
        )
        for doc_id, leaf, subroot, root, proof in plain.merkle_proofs(
            docs.collect(), 16
        )
    ]
    assert_rows(queries.verified_copy(docs, docs), expected)
