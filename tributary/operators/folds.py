"""User functions over groups and keyed state, run without gathering a group in one place.

``fold_groups`` runs an associative user fold in two levels: first over
slices of each group (salted, or ranges of the sort order when the fold is
order-dependent), then over the slice results, so a hot group is folded by
many tasks.  ``keyed_steps`` runs a user step function once per record in
order per key: records are hash-partitioned by key and sorted, and each task
walks its rows in Arrow batches carrying only the current key's state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tributary.operators.ordered import BUCKET, with_range_bucket
from tributary.session import ensure_python_package


def _same_key(a: tuple, b: tuple) -> bool:
    return all((pd.isna(x) and pd.isna(y)) or x == y for x, y in zip(a, b))


def _walk_batches(batches: Iterator[pd.DataFrame], by: list[str], fold, merge, names: list[str]):
    """Fold key-sorted batches group-wise, once per batch; a group may span batches.

    ``fold(rows, by)`` returns one row per group of ``by`` in order of
    appearance.  The last group of a batch is held back and merged with the
    first group of the next batch when the keys are equal, so memory holds one
    batch and one partial row.
    """
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        res = fold(pdf.reset_index(drop=True), by).reset_index(drop=True)
        if carry is not None:
            if _same_key(tuple(carry.iloc[0][by]), tuple(res.iloc[0][by])):
                head = merge(pd.concat([carry, res.iloc[:1]], ignore_index=True), by)
                res = pd.concat([head, res.iloc[1:]], ignore_index=True)
            else:
                res = pd.concat([carry, res], ignore_index=True)
        carry, done = res.iloc[-1:], res.iloc[:-1]
        if len(done):
            yield done[names]
    if carry is not None:
        yield carry[names]


def fold_groups(df: DataFrame, keys: list[str], fold: Callable[[pd.DataFrame, list[str]], pd.DataFrame],
                merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame], schema: str,
                order: list[str] | None = None, buckets: int | None = None,
                bounds_from: DataFrame | None = None) -> DataFrame:
    """Fold each group of ``keys`` with vectorised user functions.

    ``fold(rows, by)`` gets a pandas frame of rows sorted by ``by`` (and by
    ``order`` within a group) and returns one row per group: the ``by`` columns
    and the columns of ``schema`` (a partial result).  ``merge(partials, by)``
    combines consecutive partial rows per group the same way.  Together they
    must be associative: merging the folds of consecutive parts gives the fold
    of all rows (``rows.groupby(by, sort=False).agg(...)`` usually is).

    Without ``order`` each task first folds its own rows per key (a combiner);
    with ``order`` the rows are cut into ranges of the order and each (key,
    range) is folded in order.  The partials are then shuffled by key, sorted
    by range, and merged.  Both levels call the user functions once per Arrow
    batch, never gathering a group in one place.
    """
    ensure_python_package(df.sparkSession)
    key_schema = [f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
    value_names = [f.strip().split()[0] for f in schema.split(",")]
    if order:
        staged = with_range_bucket(df, order[0], buckets, bounds_from)
        first_by = keys + [BUCKET]
        sorted_rows = staged.repartition(*first_by).sortWithinPartitions(*first_by, *order)
        partials = sorted_rows.mapInPandas(
            lambda it: _walk_batches(it, first_by, fold, merge, first_by + value_names),
            ", ".join(key_schema + [f"{BUCKET} int", schema]))
        rank = [BUCKET]
    else:
        partials = df.sortWithinPartitions(*keys).mapInPandas(
            lambda it: _walk_batches(it, keys, fold, merge, keys + value_names), ", ".join(key_schema + [schema]))
        rank = []
    regrouped = partials.repartition(*keys).sortWithinPartitions(*keys, *rank)
    return regrouped.mapInPandas(lambda it: _walk_batches(it, keys, merge, merge, keys + value_names),
                                 ", ".join(key_schema + [schema]))


def keyed_steps(df: DataFrame, key: str, order: list[str], step: Callable, schema: str,
                partitions: int | None = None) -> DataFrame:
    """Call ``step(row, state) -> (outputs, state)`` once per record, in ``order`` within each key.

    ``row`` is a dict of the record's columns, ``state`` the key's previous
    state (None at first); ``outputs`` is a list of dicts matching ``schema``.
    """
    ensure_python_package(df.sparkSession)
    shuffled = df.repartition(partitions, key) if partitions else df.repartition(key)
    ordered = shuffled.sortWithinPartitions(key, *order)
    names = [f.split()[0] for f in schema.split(",")]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                if row[key] != current:
                    current, state = row[key], None
                emitted, state = step(row, state)
                out.extend(emitted)
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(walk, schema)
