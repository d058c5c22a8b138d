"""Join operators: skew-aware salted joins, size-checked broadcasts and multi-way joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylake.operators.codes import bounded_broadcast
from partylake.sources.sinks import stored


def hot_keys(df: DataFrame, keys: str | list[str], share: float = 0.01, sample_fraction: float = 0.05,
             seed: int = 17) -> DataFrame:
    """Keys holding more than ``share`` of a (sampled) side: at most ``1/share`` rows.

    Detection only decides where to salt, so a sample is enough; the join
    result never depends on which keys are found.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sample = df.select(*keys).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(*keys).count()
    limit = max(int(sample.count() * share), 1)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return counts.where((F.col("count") > limit) & not_null).select(*keys)


def salted_join(fact: DataFrame, dim: DataFrame, keys: str | list[str], how: str = "inner", salts: int = 16,
                share: float = 0.01, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join that spreads the fact side's hot keys over ``salts`` tasks.

    Only hot keys are salted: their fact rows take a salt from a hash of the
    row, and the matching dimension rows are replicated once per salt.  Cold
    keys keep salt 0, so the dimension is not multiplied.  The result equals
    ``fact.join(dim, keys, how)`` for ``how`` in inner/left.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = [keys] if isinstance(keys, str) else list(keys)
    # Stored, so that both sides salt the same keys even if the sample would differ when drawn again.
    hot = stored(hot_keys(fact, keys, share), "hot_keys") if hot is None else hot
    bound = int(1 / share) + 1
    hot = bounded_broadcast(hot.withColumn("_hot", F.lit(True)), bound)
    fact_cols = [F.col(f"`{c}`") for c in fact.columns]
    salted_fact = (fact.join(hot, keys, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*fact_cols), F.lit(salts)))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop("_hot"))
    salted_dim = (dim.join(hot, keys, "left")
                  .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                                 .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    return salted_fact.join(salted_dim, keys + ["_salt"], how).drop("_salt")


def broadcast_join(fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join that broadcasts ``dim`` when it holds at most ``max_rows`` rows, else shuffles."""
    return fact.join(bounded_broadcast(dim, max_rows), on, how)


def repartitioned_join(a: DataFrame, b: DataFrame, key: str, partitions: int, how: str = "inner") -> DataFrame:
    """Hash-partition both sides on the key into the same number of partitions, then join."""
    return a.repartition(partitions, key).join(b.repartition(partitions, key), key, how)


def multiway_outer(frames: list[DataFrame], key: str) -> DataFrame:
    """Full outer join of several frames on one key column, merged into a single column."""
    return reduce(lambda left, right: left.join(right, key, "full"), frames)


def multiway_nest(base: DataFrame, base_key: str, named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Left-join named frames onto ``base`` by key.

    Each joined frame's columns appear flat with its name as prefix and again
    packed into one struct named after it; an unmatched side gives a struct of
    nulls rather than a null struct.
    """
    out = base
    structs: list[Column] = []
    for name, (df, key) in named.items():
        prefixed = df.select(*[F.col(f"`{c}`").alias(f"{name}_{c}") for c in df.columns])
        out = out.join(prefixed, out[base_key] == prefixed[f"{name}_{key}"], "left")
        structs.append(F.struct(*[F.col(f"{name}_{c}").alias(c) for c in df.columns]).alias(name))
    return out.select("*", *structs)

