"""Deterministic random sampling as SQL expressions.

Each sample is a function of its key columns, so a retried task produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# By Hoeffding's bound, a count further than this many times sqrt(successes) from its mean has a
# probability under 1e-21, which is below the resolution of the uniform samples.
_MAX_STDDEVS = 5


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform sample in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of `successes` picked in `draws` from `population`, without replacement.

    Uses the Gumbel-max trick: one pass over the candidate counts adds Gumbel noise to each log
    probability and takes the argmax. This samples the exact distribution in O(sqrt(successes)).
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    max_deviation = _MAX_STDDEVS * F.sqrt(successes)
    min_count = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    max_count = F.least(draws, successes, F.ceil(mean + max_deviation))

    def update_argmax(state: Column, count: Column) -> Column:
        score = state["log_weight"] - F.log(-F.log(uniform(key, count)))
        pmf_ratio = ((successes - count) / (count + 1)) * (
            (draws - count) / (population - successes - draws + count + 1)
        )
        best = F.greatest(
            state["best"], F.struct(score.alias("noisy"), count.alias("count"))
        )
        return F.struct(
            (state["log_weight"] + F.log(pmf_ratio)).alias("log_weight"),
            best.alias("best"),
        )

    initial_best = F.struct(
        F.lit(float("-inf")).alias("noisy"), min_count.alias("count")
    )
    initial_state = F.struct(F.lit(0.0).alias("log_weight"), initial_best.alias("best"))
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_argmax)[
        "best"
    ]["count"]


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample how many items of each category are picked in `draws`, without replacement.

    `counts` is an array of longs with the size of each category. Categories are sampled in order,
    each conditional on the previous ones, so the result sums to `draws`.
    """

    def build_state(
        population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return F.struct(
            population.alias("balls"),
            remaining_draws.alias("draws"),
            sampled_counts.alias("taken"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        category_key = F.xxhash64(key, F.size(state["taken"]))
        sample = hypergeometric(state["balls"], count, state["draws"], category_key)
        # The single-element array binds the sample to a lambda variable, so it is evaluated once.
        return F.transform(
            F.array(sample),
            lambda num_drawn: build_state(
                state["balls"] - count,
                state["draws"] - num_drawn,
                F.array_append(state["taken"], num_drawn),
            ),
        )[0]

    population = F.aggregate(
        counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    initial_state = build_state(
        population, draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, sample_category)["taken"]
