"""SKUs one typing mistake apart, found without comparing all pairs.

Two texts that differ by one added, missing, wrong or swapped character become equal once one
character, at most, is taken out of each. So every SKU is filed under itself and under each text
that is left when one of its characters is removed; only SKUs filed together are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellermargin.operators.quality import normal_sku


def _filed(form: Column) -> Column:
    """Hashes of a text and of every text with one character less."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(form)), lambda i: F.xxhash64(F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(form)), shorter))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two adjacent characters of `a` gives `b`."""

    def swap(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    return (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swap(i) == b)


def sku_near_variants(lines: DataFrame) -> DataFrame:
    """Pairs of normal SKU forms one typing mistake apart, each with its number of lines.

    The normal form ignores case and surrounding white space, as in `sku_variants`; blank SKUs are
    left out. `sku_a` comes first in binary order.
    """
    forms = lines.where(F.col("sku").isNotNull()).groupBy(normal_sku().alias("form")).agg(F.count(F.lit(1)).alias("lines")).where("form <> ''")
    filed = forms.select("form", F.explode(_filed(F.col("form"))).alias("key"))
    a, b = F.col("sku_a"), F.col("sku_b")
    together = filed.withColumnRenamed("form", "sku_a").join(filed.withColumnRenamed("form", "sku_b"), "key").where(a < b)
    apart = F.levenshtein(a, b, 2)
    near = together.select("sku_a", "sku_b").distinct().where((apart == 1) | ((apart == 2) & _swapped(a, b)))
    for side in ("a", "b"):
        near = near.join(forms.select(F.col("form").alias(f"sku_{side}"), F.col("lines").alias(f"lines_{side}")), f"sku_{side}")
    return near.select("sku_a", "sku_b", "lines_a", "lines_b")
