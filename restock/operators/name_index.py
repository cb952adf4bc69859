"""Product search by name through a stored index, for catalogues too large to scan for every search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.operators.priorities import contains_ci, result_page

FRAGMENT = 3


def name_index(skus: DataFrame) -> DataFrame:
    """Every fragment of one to three letters in a SKU name, with the name, its product and the product's listed name.

    Letters are in lower case.  SKUs without a name have no rows.
    """
    listed = skus.groupBy("drug_id", "form_id").agg(F.min(F.trim("drug_name")).alias("listed_name"))
    names = skus.where(F.length("drug_name") > 0).select("drug_id", "form_id", "drug_name").distinct()
    text = F.lower("drug_name")

    def parts(length: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda start: F.substring(text, start, F.lit(length)))

    found = F.array_distinct(F.concat(*[parts(n) for n in range(1, FRAGMENT + 1)]))
    fragments = names.select("*", F.explode(found).alias("fragment"))
    same = F.col("n.drug_id").eqNullSafe(F.col("l.drug_id")) & F.col("n.form_id").eqNullSafe(F.col("l.form_id"))
    return fragments.alias("n").join(listed.alias("l"), same).select("fragment", "n.drug_id", "n.form_id", "drug_name", "listed_name")


def write_name_index(skus: DataFrame, path: str) -> str:
    """Store the index sorted by fragment, so that a search reads only the row groups that hold its fragments."""
    ranges = name_index(skus).repartitionByRange("fragment", "drug_id", "form_id")
    ranges.sortWithinPartitions("fragment", "drug_id", "form_id").write.mode("errorifexists").parquet(path)
    return path


def search_names(index: DataFrame, name: str, page: int = 0, page_size: int = 200) -> DataFrame:
    """``product_search`` by name over all sources, read from the index.

    A name that contains a token also contains the token's first letters, so
    only the index rows of these are read and compared with the whole token.
    ``name`` must hold at least one token.
    """
    tokens = [t for t in name.split(" ") if t]
    if not tokens:
        raise ValueError("the name to search for is empty")
    product = ["drug_id", "form_id", "listed_name"]
    matches = None
    for token in tokens:
        start = token.lower()[:FRAGMENT]
        hits = index.where((F.col("fragment") == start) & contains_ci("drug_name", token)).select(*product).distinct()
        if matches is None:
            matches = hits
        else:
            other = hits.toDF("o_drug", "o_form", "o_name")
            same = F.col("drug_id").eqNullSafe(F.col("o_drug")) & F.col("form_id").eqNullSafe(F.col("o_form"))
            matches = matches.join(other, same, "left_semi")
    return result_page(matches.withColumnRenamed("listed_name", "drug_name"), page, page_size)
