"""Fill-in-the-middle texts from a seekable compressed store.

A text is stored as independent zstandard frames, each with the number of lines
and characters before it. To cut a text at a line, only the frame that holds the
cut is decompressed; the frames between cuts go into the rearranged text as they
are. Frames in a row are one valid zstandard stream, so the result can be read
frame by frame, and its digests need no more memory than one frame.

A text is cut at two lines chosen by a hash of its id. Marks name the parts:
``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle. Form ``psm`` has them in this
order, ``spm`` begins with the suffix, ``plain`` is the text as it was.

Defined results: a NULL text counts as empty. Empty texts, and those that hold a
mark, stay plain. Rows are independent, so repeated ones give equal results;
other columns of the input are kept, except for those that are added.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_type

FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"

FRAMES, NUMBERS = pa.list_(pa.binary()), pa.list_(pa.int64())
STORE = pa.struct({"frames": FRAMES, "lines_before": NUMBERS, "chars_before": NUMBERS, "n_lines": pa.int64(), "marked": pa.bool_()})
REARRANGED = pa.struct({"frames": FRAMES, "prefix_chars": pa.int64(), "middle_chars": pa.int64()})
DIGESTS = pa.struct({"output_sha256": pa.string(), "restored_sha256": pa.string()})


def pack(text: str) -> bytes:
    return zstandard.compress(text.encode("utf-8", "surrogatepass"), 3)


def unpack(frame: bytes) -> str:
    return zstandard.decompress(frame).decode("utf-8", "surrogatepass")


def store_text(text: str | None) -> tuple[list[bytes], list[int], list[int], int, bool]:
    """Frames of a text, the lines ended and characters passed before each, its lines, and whether it holds a mark."""
    text = text or ""
    frames, lines, starts, ended = [], [], range(0, len(text), FRAME_CHARS), 0
    for start in starts:
        part = text[start:start + FRAME_CHARS]
        frames.append(pack(part))
        lines.append(ended)
        ended += part.count("\n")
    return frames, lines, list(starts), ended + (text[-1:] not in ("", "\n")), any(mark in text for mark in MARKS)


class StoredText:
    """Cuts of one stored text."""

    def __init__(self, frames: list[bytes], lines_before: list[int], chars_before: list[int], n_lines: int):
        self.frames, self.lines, self.chars, self.n_lines = list(frames), list(lines_before), list(chars_before), n_lines

    def after(self, line: int) -> tuple[int, int]:
        """Where the first ``line`` lines end: a frame and a character in it."""
        if line <= 0:
            return 0, 0
        if line >= self.n_lines:
            return len(self.frames), 0
        frame = bisect_left(self.lines, line) - 1
        text, at = unpack(self.frames[frame]), 0
        for _ in range(line - self.lines[frame]):
            at = text.index("\n", at) + 1
        return frame, at

    def position(self, cut: tuple[int, int]) -> int:
        """Characters before a cut."""
        frame, at = cut
        if frame < len(self.frames):
            return self.chars[frame] + at
        return self.chars[-1] + len(unpack(self.frames[-1])) if self.frames else 0

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[bytes]:
        """The frames from one cut to another; only cut ones are made anew."""
        (first, skip), (last, stop) = start, end
        if first == last:
            if stop > skip:
                yield pack(unpack(self.frames[first])[skip:stop])
            return
        yield pack(unpack(self.frames[first])[skip:]) if skip else self.frames[first]
        yield from self.frames[first + 1:last]
        if stop:
            yield pack(unpack(self.frames[last])[:stop])


def rearrange(text: StoredText, form: str, first: int, second: int) -> tuple[list[bytes], int | None, int | None]:
    """Frames of the rearranged text, and the lengths of its prefix and middle."""
    if form == "plain":
        return text.frames, None, None
    start, end = text.after(first), text.after(second)
    suffix = [pack(SUFFIX), *text.between(end, (len(text.frames), 0))]
    prefix = [pack(PREFIX), *text.between((0, 0), start)]
    middle = [pack(MIDDLE), *text.between(start, end)]
    before = text.position(start)
    return [*(suffix + prefix if form == "spm" else prefix + suffix), *middle], before, text.position(end) - before


def restored(frames: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The frames of the original text, from those of the rearranged one."""
    if form == "plain":
        yield from frames
        return
    parts: dict[str, list[bytes]] = {}
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if size == len(PREFIX) and (mark := unpack(frame)) in MARKS:
            current = parts[mark] = []
        else:
            current.append(frame)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from parts[mark]


def sha256(frames: Iterable[bytes]) -> str:
    """Digest of the text that the frames hold, one frame at a time."""
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(zstandard.decompress(frame))
    return digest.hexdigest()


def _add(function: Callable[..., object], result: pa.DataType, *columns: str | Column) -> Column:
    """A column of ``function`` over others. Values are read from their Arrow batch one at a time."""
    def over(*batch: pa.Array) -> pa.Array:
        return pa.array((function(*(value.as_py() for value in row)) for row in zip(*batch)), result)

    return F.arrow_udf(over, from_arrow_type(result))(*columns)


def _rearranged(frames: list[bytes], lines: list[int], chars: list[int], n_lines: int, form: str, first: int, second: int) -> tuple:
    return rearrange(StoredText(frames, lines, chars, n_lines), form, first, second)


def digests(frames: str, form: str) -> Column:
    """Digests of each rearranged text and of the original rebuilt from it."""
    return _add(lambda own, how: (sha256(own), sha256(restored(own, how))), DIGESTS, frames, form)


def read_text(frames: str) -> Column:
    """The text that frames hold."""
    return _add(lambda own: "".join(map(unpack, own)), pa.string(), frames)


def draws(doc_id: Column, seed: int, count: int = 4) -> list[Column]:
    """Numbers below 2**32 that the seed and the id fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def store(documents: DataFrame) -> DataFrame:
    """``documents`` with the seekable store of each ``text`` in its place."""
    return documents.withColumn("stored", _add(store_text, STORE, "text")).drop("text")


def fill_in_middle(store: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearranges ``percent`` of the stored texts, of those ``suffix_first_percent`` with the suffix first.

    Adds ``form`` and ``rearranged``: the new text's frames (see :func:`read_text`),
    and how many characters its prefix and middle have.
    """
    one, two, chosen, order = draws(F.col("doc_id"), seed)
    lines = F.col("stored.n_lines")
    cuts = one % (lines + 1), two % (lines + 1)
    form = (F.when((lines == 0) | F.col("stored.marked") | (chosen % 100 >= percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    return store.withColumn("form", form).withColumn("rearranged", _add(
        _rearranged, REARRANGED, "stored.frames", "stored.lines_before", "stored.chars_before", lines, "form", F.least(*cuts), F.greatest(*cuts)))
