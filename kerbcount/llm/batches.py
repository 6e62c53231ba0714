"""Apply NumPy functions to Arrow batches, once per text or once per batch of small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbcount.llm.frames import KEY

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    The hashes and offsets that a worker derives from a text are many times its size.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def single_pass_udf(
    return_type: DataType | str,
) -> Callable[[Callable], Callable[..., Column]]:
    """Like `arrow_udf`, but marked nondeterministic so it is never inlined into a filter.

    Inlining would evaluate the UDF again in a second Python worker, which the executor keeps alive.
    """
    return lambda function: F.arrow_udf(function, return_type).asNondeterministic()


def expand_texts(
    texts_df: DataFrame,
    expand_fn: Callable[..., Iterable[dict[str, np.ndarray]]],
    fields: str,
) -> DataFrame:
    """Expand each text into rows containing its `KEY` columns and `fields`.

    `expand_fn` receives the non-key column values and yields dicts of equal-length column arrays.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_args = zip(
                *(column.to_pylist() for column in batch.drop_columns(KEY).columns)
            )
            expanded = [
                (i, part)
                for i, args in enumerate(row_args)
                for part in expand_fn(*args)
            ]
            if expanded:
                row_indices, parts = zip(*expanded)
                sizes = [len(next(iter(part.values()))) for part in parts]
                result = batch.select(KEY).take(np.repeat(row_indices, sizes))
                for name in parts[0]:
                    column = np.concatenate([part[name] for part in parts])
                    result = result.append_column(name, pa.array(column))
                yield result

    configure_arrow_batch_size(texts_df.sparkSession)
    return texts_df.mapInArrow(process_partition, f"doc long, variant long, {fields}")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `batch_fn(batch, bounds)` on batches of complete groups.

    Group i spans bounds[i]:bounds[i + 1]. Unlike `applyInArrow`, this avoids a Python call per
    group. The caller is responsible for limiting group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in filter(len, batches):
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            key_changes = [
                np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                for key in keys
            ]
            group_starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
            pending_group = batch[group_starts[-1] :]
            if len(group_starts) > 1:
                yield from batch_fn(batch[: group_starts[-1]], group_starts)
        if pending_group is not None:
            yield from batch_fn(pending_group, np.array([0, len(pending_group)]))

    configure_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
