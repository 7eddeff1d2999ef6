"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text.  A text is cut
into chunks, every chunk is compressed with each dictionary, and the language
with the smallest total wins: shared words and letter sequences cost little.
Chunks keep a long text from becoming its own dictionary.

A text that is null or has no letter is ``und`` with score 0.  Equal totals go
to the language that sorts first.  ``margin`` is how much smaller the winner's
total is than the runner-up's; below ``min_margin`` the prediction counts as
rejected.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes of sample text in one language's dictionary, and documents they are taken from at most.
SAMPLE_BYTES = 100_000
SAMPLE_TEXTS = 400
CHUNK_BYTES = 2_000
#: Smallest relative difference between the two best languages of a sure prediction.
MIN_MARGIN = 0.01

PREDICTED = "struct<lang:string,score:double,rejected:boolean>"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The letters of a text in lower case, words apart by one space; empty if it has none."""
    if not any(map(str.isalpha, text or "")):
        return b""  # signs such as fractions count as part of words, but aren't letters
    return _NOT_LETTERS.sub(" ", text or "").strip().lower().encode("utf-8")


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Sample text of every language in ``labelled``.

    The starts of about SAMPLE_TEXTS texts of each language, picked by hash, fill
    up to SAMPLE_BYTES, so a sample doesn't grow with the input.  Rows without a
    language or a letter are left out.
    """
    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    usable = usable.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(map(tuple, usable.groupBy("lang").count().collect()))
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SAMPLE_TEXTS / n))))
    size = SAMPLE_BYTES // SAMPLE_TEXTS
    picked = usable.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
    texts: dict[str, set[bytes]] = {name: set() for name in counts}
    for name, start in picked.select("lang", F.substring("text", 1, 20 * size)).toLocalIterator():
        texts[name].add(letters(start))
    samples = {}
    for name, found in texts.items():
        each = max(size, SAMPLE_BYTES // max(1, len(found)))
        samples[name] = b" ".join(start[:each] for start in sorted(found))[:SAMPLE_BYTES]
    return samples


class Compressors:
    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        import zstandard

        self.languages = [name for name, _ in samples]
        self.compress = []
        for _, sample in samples:
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            self.compress.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False).compress)

    def predict(self, text: str | None, min_margin: float) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is too narrow."""
        data = letters(text)
        if not data or not self.languages:
            return UNKNOWN, 0.0, True
        chunks = [data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
        totals = sorted((sum(map(len, map(compress, chunks))), name) for name, compress in zip(self.languages, self.compress))
        best, runner_up = totals[0][0], totals[min(1, len(totals) - 1)][0]
        margin = 1 - best / runner_up if len(totals) > 1 else 1.0
        return totals[0][1], margin, margin < min_margin


@functools.lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> Compressors:
    return Compressors(samples)


def predict(text: Column | str, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of the language, the margin as score, and whether the prediction is rejected."""
    ordered = tuple(sorted(samples.items()))

    def languages_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(ordered)
        for texts in batches:
            found = [compressors.predict(text.as_py(), min_margin) for text in texts]
            columns = list(zip(*found)) or [(), (), ()]
            kinds = {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
            yield pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds.values())], list(kinds))

    return F.arrow_udf(languages_of, PREDICTED).asNondeterministic()(text)
