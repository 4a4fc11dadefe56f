"""Running NumPy over Arrow batches in bounded memory.

Texts are taken a slice at a time, so a task needs a multiple of the slice, or of its longest text if that is
longer. Ragged data, such as the words of several texts, is one flat array with the offsets of each row.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a task that yields its results as columns by name."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def run(batches):
        for columns in task(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    run.__name__ = task.__name__
    return rows.mapInArrow(run, declared)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to batches of many whole groups, sorted by their integer keys. Groups must be bounded."""

    def whole_groups(batches):
        pending = []
        for batch in batches:
            in_last_group = np.logical_and.reduce(
                [batch[key].to_numpy() == batch[key][-1].as_py() for key in keys]
            )
            if cut := int(in_last_group.argmax()):
                yield from function(pa.concat_batches([*pending, batch.slice(0, cut)]))
                pending = []
            pending.append(batch.slice(cut))
        if pending:
            yield from function(pa.concat_batches(pending))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), whole_groups, schema
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[slice]:
    """Cut texts into consecutive slices within both bounds. A longer text is a slice of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with a bounded amount of ``text``."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max_bytes):
            yield batch[rows]


def get_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """The key columns of the given rows, or of all."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows)
        for name in ("doc_id", "text_hash")
    }


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the offsets of each text's."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(is_word),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each row's words with one blank between them."""
    return pc.binary_join(to_list_array(words, offsets), pa.scalar(" ", words.type))


def hash_words(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word, computed once for each distinct one."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def to_padded_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, each between the two paddings, and the offsets of each text's."""
    before, after, nothing = (
        pa.scalar(padding, pa.large_binary()) for padding in (before, after, b"")
    )
    padded = pc.binary_join_element_wise(
        before, texts.fill_null("").cast(pa.large_binary()), after, nothing
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length says, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Each row's sum, maximum or the like, as floats. A row without elements gives 0."""
    result = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    result[filled] = operation.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists and each list's offsets. A null list is an empty one."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
