"""What all operators do with their rows: key them, compute on their texts and add results.

While an operator works, the caller's columns sit in one struct named `row`, where no name of theirs
can clash with a working column.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    md5,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType

from billwright.llm.words import PRESERVE_CASE, Words, text_chunks
from billwright.operators.numbering import assign_ids
from billwright.operators.slices import array_constant
from billwright.session import shuffle_partitions
from billwright.sources.scratch import materialize

# With this many groups for each partition, hashing spreads them about evenly.
GROUPS_PER_PARTITION = 8


def pack_rows(rows: DataFrame) -> DataFrame:
    """All columns in the struct `row`."""
    return rows.select(struct("*").alias("row"))


def field(name: str) -> Column:
    """One of the caller's columns."""
    return col("row")[name]


def unpack_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """The caller's columns and then the results, each replacing a column of its name."""
    columns = {
        name.lower(): field(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def with_row_key(
    rows: DataFrame, id_column: str = "doc_id", as_integer: bool = True
) -> DataFrame:
    """Each `row` with a `key` of its own that sorts like its id.

    Ids that are unique and never null serve as they are, which takes a scan of that one column.
    Otherwise the rows are numbered and written, so that a retried task sees the same keys.
    """
    rows = pack_rows(rows)
    identifier = field(id_column)
    ids = rows.select(identifier.alias("id"))
    if not as_integer or isinstance(ids.schema["id"].dataType, IntegralType):
        if ids.groupBy("id").count().where("id IS NULL OR count > 1").count() == 0:
            key = identifier.cast("bigint") if as_integer else identifier
            return rows.select(key.alias("key"), "row").where("key IS NOT NULL")
    order = {
        "unnamed": identifier.isNull(),
        "id": identifier,
        "digest": md5(col("row").cast("string")),
        "copy": monotonically_increasing_id(),
    }
    numbered, _ = assign_ids(
        materialize(rows.withColumns(order)), list(order), "key", 0
    )
    return numbered.select("key", "row")


def keyed_texts(rows: DataFrame) -> DataFrame:
    """Only the `key` and the `text` of keyed documents."""
    return rows.select("key", field("text").cast("string").alias("text"))


def map_texts(
    compute: Callable[..., Iterable], returns: str, text: Column, *more: Column
) -> Column:
    """A column computed in Arrow batches, a chunk of texts at a time.

    `compute` takes a list of UTF-8 texts and a list for each further column, and gives a value of
    the type `returns` for each text.
    """
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def over_batch(texts, *columns):
        values = []
        for rows, chunk in text_chunks(texts):
            values.extend(
                compute(chunk, *(column[rows].to_pylist() for column in columns))
            )
        return pa.array(values, arrow_type)

    over_batch.__name__ = getattr(compute, "func", compute).__name__
    # The marker keeps the optimizer from copying the call into every filter on its result.
    function = arrow_udf(over_batch, data_type).asNondeterministic()
    return function(text.cast("string"), *more)


def word_count(text: Column, rule: bytes = PRESERVE_CASE) -> Column:
    """The number of words of a text, 0 if it is null."""

    def count_words(texts: list[bytes]) -> list[int]:
        return Words(texts, rule).counts.tolist()

    return map_texts(count_words, "bigint", text)


def with_last_marked_position(
    rows: DataFrame, place: str, last: int, mark: Column, name: str
) -> DataFrame:
    """Add the highest `place` of a marked row up to each row's own, or null if there is none.

    Places are distinct numbers up to `last`. They are cut into ranges, and each range starts from
    the last mark of those before it, so no window spans the table. The rows are read twice.
    """
    ranges = GROUPS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    own_range = expr(f"int({place} div {last // ranges + 1})")
    marked = when(mark, col(place))
    ends = dict(rows.where(mark).groupBy(own_range).agg(F.max(place)).collect())
    carried = [None]
    for number in range(ranges):
        carried.append(ends.get(number, carried[-1]))
    earlier = get(array_constant(carried, "array<bigint>"), own_range)
    within = F.max(marked).over(Window.partitionBy(own_range).orderBy(place))
    return rows.withColumn(name, coalesce(within, earlier))
