"""Cold-start demand for unseen site-SKU pairs, modeled as a site factor times a SKU factor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, lit

from shelfcast.operators.distribution import fits_broadcast, with_join_hint
from shelfcast.runtime import materialize
from shelfcast.schema import CODE, SITE

# When factors are broadcast, chain this many updates in one query plan before truncating lineage.
UPDATES_PER_PLAN = 4


def fit_site_sku_factors(
    levels: DataFrame, n_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Factorize positive `level` values and return the site and SKU `factor` DataFrames.

    Each iteration rescales the SKU factors, then the site factors, so that fitted totals match
    observed totals. `levels` is scanned on every update, so pass a materialized DataFrame.

    Small factor tables are broadcast, so only partial sums are shuffled. Larger ones are
    materialized after each update and use a shuffle join, where Spark splits skewed sites or SKUs.
    """
    counts = levels.agg(
        *(count_distinct(key).alias(key) for key in (SITE, CODE))
    ).first()
    checkpoint_interval = UPDATES_PER_PLAN if fits_broadcast(max(counts)) else 1
    updates = [(CODE, SITE), (SITE, CODE)] * n_iterations

    factors = {SITE: levels.select(SITE).distinct().withColumn("factor", lit(1.0))}
    for step, (key, join_key) in enumerate(updates, start=1):
        updated = (
            levels.join(with_join_hint(factors[join_key], counts[join_key]), join_key)
            .groupBy(key)
            .agg(expr("sum(level) / sum(factor) AS factor"))
        )
        is_final = step >= len(updates) - 1
        factors[key] = (
            materialize(updated)
            if is_final or step % checkpoint_interval == 0
            else updated
        )
    return factors[SITE], factors[CODE]
