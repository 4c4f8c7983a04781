"""Words, hashes and row keys shared by the text operators.

Texts are handled as UTF-8 bytes in Python tasks: ``bytes.lower`` and
``bytes.split`` touch ASCII letters and ASCII white space only, so words in
any script keep their own letters.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A-Z to a-z; every other ASCII character that is neither a letter nor a digit to a space.
ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(ALNUM).split()


def signed(h: int) -> int:
    """An unsigned 64-bit value as Spark's signed long."""
    return h - (1 << 64) if h >> 63 else h


def row_key(df: DataFrame) -> Column:
    """64-bit hash of a whole row.

    Together with the row's id it tells rows apart where ids repeat or are
    null; rows that agree in every column share it and get equal results.
    Columns that hold maps, which have no hash, count as their JSON text.
    """
    return F.xxhash64(*[F.to_json(F.struct(f"`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`")
                        for f in df.schema])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``most`` bytes of text, or one row: some documents are very long."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, rows: Callable[[list[bytes]], dict[str, list]], schema: str,
              text: str = "text") -> DataFrame:
    """Replace the text column of ``df`` by the columns that ``rows`` makes from a batch of texts.

    ``schema`` declares those columns; all other columns pass through.
    """
    rest = [c for c in df.columns if c != text]
    out = df.select(*[f"`{c}`" for c in rest]).schema
    for field in df.sparkSession.createDataFrame([], schema).schema:
        out = out.add(field)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(out)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = rows(texts_of(part, text))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name).cast(f.type) if f.name in rest
                     else pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(work, out)
