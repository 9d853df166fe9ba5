"""Fill-in-the-middle training texts, made of whole lines.

A text is cut into its lines, and two cut points drawn from a hash of the document's id part them into
prefix, middle and suffix. The parts are written behind markers in one of two orders: ``psm`` (prefix,
suffix, middle) or ``spm`` (suffix, prefix, middle), so that a model learns to write the middle last.

Each Arrow batch goes through ``pyarrow.compute`` as a whole: texts are split into lists of lines, the
lists are flattened with the row each line came from, lines are numbered within their row and filtered
by the part they fall in, and the parts are joined again. Batches are worked on in slices of
``SLICE_BYTES``, so memory is bounded by the longest text.

Odd input: null texts count as empty; empty texts and texts that contain a marker stay as they are (form
``plain``); a text of one line has two empty parts; rows with the same id are cut at the same draws, rows
without an id like one whose id is the empty text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Markers before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
SLICE_BYTES = 8 << 20
DRAWS = 4
ADDED = "n_units long, form string, output string, prefix_chars long, middle_chars long"


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take about SLICE_BYTES together."""
    sizes = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
    start = 0
    for run in pc.run_end_encode(pc.divide(sizes, SLICE_BYTES)).run_ends.to_pylist():
        yield batch.slice(start, run - start)
        start = run


def _modulo(values: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, by), by))


def _joined(lines: pa.Array, counts: pa.Array) -> pa.Array:
    """One text per row from the next ``counts`` lines of each."""
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(counts)]).cast(pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "")


def rearrange(texts: pa.Array, draws: list[pa.Array], percent: int, spm_percent: int,
              markers: tuple[str, str, str]) -> list[pa.Array]:
    """The columns ADDED for an array of texts and its random draws."""
    texts = pc.fill_null(texts, "")
    split = pc.split_pattern(texts, "\n")
    starts, sizes = split.offsets[:-1], pc.list_value_length(split)
    row, pieces = pc.list_parent_indices(split), pc.list_flatten(split)
    ordinal = pc.subtract(pa.array(np.arange(len(pieces))), pc.take(starts, row))

    # All pieces but a row's last were ended by a line break; a last one without text is no line.
    ended = pc.less(ordinal, pc.subtract(pc.take(sizes, row), 1))
    real = pc.or_(ended, pc.not_equal(pieces, ""))
    lines = pc.binary_join_element_wise(pieces, pc.if_else(ended, "\n", ""), "").filter(real)
    row, ordinal = row.filter(real), ordinal.filter(real)
    last = pc.take(pieces, pc.subtract(split.offsets[1:], 1))
    n = pc.add(pc.subtract(sizes, 1), pc.not_equal(last, "").cast(pa.int32())).cast(pa.int64())

    cuts = [_modulo(draw, pc.add(n, 1)) for draw in draws[:2]]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    before_first, before_second = pc.less(ordinal, pc.take(first, row)), pc.less(ordinal, pc.take(second, row))
    prefix = _joined(lines.filter(before_first), first)
    middle = _joined(lines.filter(pc.and_not(before_second, before_first)), pc.subtract(second, first))
    suffix = _joined(lines.filter(pc.invert(before_second)), pc.subtract(n, second))

    hundred = pa.scalar(100, pa.int64())
    plain = pc.or_(pc.equal(texts, ""), pc.greater_equal(_modulo(draws[2], hundred), percent))
    for marker in markers:
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    spm = pc.less(_modulo(draws[3], hundred), spm_percent)
    p, s, m = markers
    output = pc.if_else(spm, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""),
                        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, ""))
    chars = lambda part: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64()))
    return [n, pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")), pc.if_else(plain, texts, output),
            chars(prefix), chars(middle)]


def fill_in_middle(docs: DataFrame, percent: int = 100, spm_percent: int = 50, salt: str = "7:",
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One row per document: doc_id, n_units (lines), form, output, prefix_chars and middle_chars.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these suffix first. Another ``salt``
    draws other cuts. ``restored`` gives the texts back.
    """
    if any(a != b and b in a or a.endswith(b[:k]) for a in markers for b in markers for k in range(1, len(b))):
        raise ValueError("markers may not overlap or contain each other: texts couldn't be restored")
    digits = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digits, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(DRAWS)]
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(ADDED).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text") if len(batch) else ():
                made = rearrange(part.column(1), part.columns[2:], percent, spm_percent, markers)
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names=schema.names)

    return docs.select("doc_id", "text", *draws).mapInArrow(run, schema)


def restored(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that a rearranged ``output`` was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def part(marker: str) -> Column:
        """What follows ``marker``, up to the next marker or the end."""
        found = F.split_part(output, F.lit(marker), F.lit(2))
        for other in markers:
            found = found if other == marker else F.split_part(found, F.lit(other), F.lit(1))
        return found

    prefix, suffix, middle = map(part, markers)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
