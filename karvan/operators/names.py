"""Resolve names and identifiers against the dimension tables, and add display names for ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.functions import text
from karvan.operators.reshape import union_by_name


def distinct_names(*sources: tuple[DataFrame, list[str]]) -> DataFrame:
    """Return the distinct non-null values across the given DataFrames and columns as ``raw_name``."""
    name_dfs = (
        df.select(F.explode(F.array(*columns)).alias("raw_name"))
        for df, columns in sources
    )
    return union_by_name(*name_dfs).dropna().distinct()


def with_normal_forms(names: DataFrame) -> DataFrame:
    """Add the cleaned ``raw_name``, its four Unicode normalization forms, and a key for loose matching."""
    cleaned = names.withColumn("cleaned", text.clean_name("raw_name"))
    forms = {
        form.lower(): text.normalize_unicode(F.col("cleaned"), form)
        for form in text.NORMALIZATION_FORMS
    }
    return cleaned.withColumns({**forms, "match_key": text.match_key("raw_name")})


def find_unresolved_names(
    staged: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Return entered names that match zero or multiple ids, with the affected volume and a suggested id."""
    unpivot_sql = "stack(2, 'product', product_name, 'distributor', distributor_name) as (name_kind, name)"
    entered_names = staged.selectExpr(unpivot_sql, "delivered_quantity").selectExpr(
        "name_kind",
        "coalesce(rtrim(name), '') as typed_name",
        "delivered_quantity",
        "1L as row_count",
    )
    titles = union_by_name(
        products.selectExpr("'product' as name_kind", "product_id as id", "title"),
        distributors.selectExpr(
            "'distributor' as name_kind", "distributor_id as id", "title"
        ),
    )
    unresolved = (
        union_by_name(
            entered_names,
            titles.select(
                "name_kind", text.exact_name("title").alias("typed_name"), "id"
            ),
        )
        .groupBy("name_kind", "typed_name")
        .agg(
            F.count("id").alias("matching_ids"),
            F.count("row_count").alias("row_count"),
            F.zeroifnull(F.sum("delivered_quantity")).alias("delivered_quantity"),
        )
        .filter("row_count > 0 and matching_ids != 1")
        .withColumn("match_key", text.match_key("typed_name"))
    )
    suggestions = (
        titles.withColumn("match_key", text.match_key("title"))
        .filter("match_key != ''")
        .groupBy("name_kind", "match_key")
        .agg(F.min("id").alias("suggested_id"))
    )
    return unresolved.join(suggestions, ["name_kind", "match_key"], "left").drop(
        "match_key"
    )


def resolve_products(identifiers: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve each distinct ``identifier`` by id, falling back to English name. Ties go to the lowest id."""
    english_name = F.nullif(text.trim_whitespace("title_en"), F.lit(""))
    candidates = union_by_name(
        identifiers.selectExpr("identifier", "true as asked"),
        products.selectExpr("string(product_id) as identifier", "product_id as by_id"),
        products.select(
            english_name.alias("identifier"), F.col("product_id").alias("by_name")
        ),
    )
    return (
        candidates.filter("identifier is not null")
        .groupBy("identifier")
        .agg(*(F.min(name).alias(name) for name in ("asked", "by_id", "by_name")))
        .filter("asked")
        .selectExpr(
            "identifier",
            "coalesce(by_id, by_name) as product_id",
            "nvl2(by_id, 'id', nvl2(by_name, 'name', 'none')) as matched_by",
        )
    )


def with_product_labels(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the Persian ``product`` and English ``product_en`` names, falling back to the id if missing."""
    titles = products.selectExpr(
        "product_id", "title as product", "title_en as product_en"
    )
    labels = {
        name: text.display_name(name, F.col("product_id"))
        for name in ("product", "product_en")
    }
    return df.join(titles, "product_id", "left").withColumns(labels)


def with_distributor_labels(df: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add the ``distributor`` name, falling back to the id if missing."""
    titles = distributors.selectExpr("distributor_id", "title as distributor")
    label = text.display_name("distributor", F.col("distributor_id"))
    return df.join(titles, "distributor_id", "left").withColumn("distributor", label)
