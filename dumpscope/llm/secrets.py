"""Secret scans: credential patterns, and a small convolutional network for the rest.

Three patterns find credentials in every text.  The network reads the characters
of every other long token with the text around it and adds those that look like
a secret.  Overlapping windows cover a token from end to end, and the highest score
counts, so a key deep inside a URL is seen too.  Where a pattern covers part of a
token, the rest is judged by itself.

The network is trained on findings of the patterns and on random keys of many forms,
against ordinary long tokens, each different token of all documents once.  In each pass,
every task goes on from the same weights over its own tokens, and their mean starts the
next pass.  The cut-off keeps ``RECALL`` of the findings and keys held back from training.

A null text has no secrets.  Spans are code points, end exclusive, ordered by
start and then by kind: assign, access, hex, model.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.text import SLICE, by_slices
from dumpscope.sinks.storage import stored

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")
#: Shortest value, access key and hexadecimal string.
LEAST = {"assign": 12, "access": 18, "hex": 16}
#: What the network judges: every token this long of characters that secrets use.
SHORTEST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)

#: Most passes over all examples, and by how much one must lower their mean loss for another to follow.
PASSES, GAIN = 12, 0.001
#: The share of examples held back from training, and of the findings among them to keep.
HELD, RECALL = 0.25, 0.98

#: Random keys that training adds, for each ordinary token and at least.
KEY_SHARE, KEYS = 0.125, 3_000
#: Their shortest length and how much longer they are on average, and the characters of their forms.
KEY_LENGTH, LONGER = 16, 12
_SMALL, _CAPITALS, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
KEY_FORMS = tuple(
    characters + _DIGITS for characters in (_SMALL + _CAPITALS, _SMALL + _CAPITALS + "+/", _SMALL + _CAPITALS + "-_", _CAPITALS, _SMALL)
)

#: Characters shown to the network: before a window, of the token, and after it.
BEFORE, INSIDE, AFTER = 12, 32, 4
#: From one window of a token to the next.
STEP = INSIDE // 2
WIDTH, FILTERS = 4, 12
#: The network sees which of these classes each character belongs to.
CLASSES = ("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "01234", "56789", "+/_-", "=", ".", ":", "\"'", " \n\t", "aeiouAEIOU", "\0")

SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def _class_table() -> np.ndarray:
    table = np.zeros((129, len(CLASSES)), np.float32)
    for at, members in enumerate(CLASSES):
        table[[ord(member) for member in members], at] = 1
    return table


def long_tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of each token that the network may judge."""
    return [token.span() for token in CANDIDATE.finditer(text)]


def pattern_spans(text: str, tokens: list[tuple[int, int]] | None = None) -> list[tuple[int, int, str]]:
    """What the three patterns find, by start; ``tokens`` are the long tokens of the text, if they are known."""
    found = []
    folded = text.lower()
    if any(word in folded for word in KEYWORDS):
        found += [(*match.span(), "assign") for match in ASSIGN.finditer(text) if len(match[2]) >= LEAST["assign"]]
    for token in long_tokens(text) if tokens is None else tokens:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            for match in pattern.finditer(text, *token):
                if match.end() - match.start() >= LEAST[kind]:
                    found.append((*match.span(), kind))
    return sorted(found, key=_order)


def _order(span: tuple[int, int, str]) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def window(text: str, start: int, end: int) -> bytes:
    """Up to INSIDE characters and their surroundings at fixed places; NUL where there is no text, DEL beyond ASCII."""
    parts = (
        text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"),
        text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0"),
        text[end : end + AFTER].ljust(AFTER, "\0"),
    )
    return "".join(parts).encode("ascii", "replace").replace(b"?", b"\x7f")


def places(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping windows over a whole token; the last one ends with it."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in (*range(start, last, STEP), last)]


#: Where the network's weights end in their row: of the filters, their bias and the output.
_ENDS = np.cumsum([WIDTH * len(CLASSES) * FILTERS, FILTERS, 2 * FILTERS])


class Network:
    """One convolution over characters, the strongest answer of each filter, one output."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        size = WIDTH * len(CLASSES)
        #: The weights, and the running mean and square of their slopes.
        self.state = np.zeros((3, _ENDS[-1] + 1), np.float32)
        self.state[0, : _ENDS[0]] = draw.normal(0, size**-0.5, size * FILTERS)
        self.state[0, _ENDS[1] : _ENDS[2]] = draw.normal(0, FILTERS**-0.5, 2 * FILTERS)
        self.steps = 0.0
        self.threshold = 0.0
        self.table = _class_table()

    def _patches(self, windows: list[bytes]) -> np.ndarray:
        codes = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)
        places = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
        return self.table.take(places, axis=0).reshape(*places.shape[:2], WIDTH * len(CLASSES))

    def _forward(self, patches: np.ndarray):
        filters, bias, out, shift = np.split(self.state[0], _ENDS)
        answers = np.maximum(patches @ filters.reshape(-1, FILTERS) + bias, 0)
        strongest = answers.argmax(axis=1)
        # The mean tells a token that is random throughout from one with a single odd place.
        highest = np.take_along_axis(answers, strongest[:, None], 1)[:, 0]
        pooled = np.concatenate([highest, answers.mean(axis=1)], axis=1)
        return answers, strongest, pooled, pooled @ out + shift

    def score(self, windows: list[bytes]) -> np.ndarray:
        blocks = [self._forward(self._patches(windows[at : at + 512]))[3] for at in range(0, len(windows), 512)]
        return np.concatenate(blocks) if blocks else np.zeros(0, np.float32)

    def score_tokens(self, tokens: list[list[bytes]]) -> np.ndarray:
        """The highest score among the windows of each token."""
        scores = self.score([window for token in tokens for window in token])
        starts = np.cumsum([0, *map(len, tokens)])[:-1]
        return np.maximum.reduceat(scores, starts) if tokens else scores

    def loss(self, windows: list[bytes], labels: np.ndarray, weight: np.ndarray) -> float:
        """The logistic loss, summed."""
        return float(np.logaddexp(0, np.where(labels > 0, -1, 1) * self.score(windows)) @ weight)

    def fit(
        self, windows: list[bytes], labels: np.ndarray, rounds: int = 1, rate: float = 0.01, seed: int = 0, weight: np.ndarray | None = None
    ) -> None:
        """Adam on the logistic loss; without ``weight``, findings and other tokens weigh the same in sum."""
        draw = np.random.default_rng(seed)
        if weight is None:
            weight = np.where(labels > 0, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
        parts = max(1, len(labels) // 128)
        for rows in (rows for _ in range(rounds) for rows in np.array_split(draw.permutation(len(labels)), parts)):
            patches = self._patches([windows[row] for row in rows])
            answers, strongest, pooled, raw = self._forward(patches)
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * self.state[0, _ENDS[1] : _ENDS[2]]
            slope = np.repeat(back[:, None, FILTERS:] / answers.shape[1], answers.shape[1], axis=1)
            np.put_along_axis(
                slope, strongest[:, None], np.take_along_axis(slope, strongest[:, None], 1) + back[:, None, :FILTERS], 1
            )
            slope *= answers > 0
            filters = patches.reshape(-1, patches.shape[2]).T @ slope.reshape(-1, FILTERS)
            slopes = np.concatenate([filters.ravel(), slope.sum((0, 1)), error @ pooled, error.sum(keepdims=True)])
            self.steps += 1
            weights, mean, square = self.state
            mean += 0.1 * (slopes - mean)
            square += 0.001 * (slopes**2 - square)
            weights -= rate * mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)


def labelled_tokens(text: str) -> Iterator[tuple[tuple[bytes, ...], int]]:
    """The windows of each long token, and how many of them, which come first, show
    what the patterns found: 0 for ordinary tokens."""
    tokens = long_tokens(text)
    known = pattern_spans(text, tokens)
    for start, end in tokens:
        if found := [span for span in known if span[0] < end and start < span[1]]:
            shown = [any(span[0] < to and at < span[1] for span in found) for at, to in places(start, end)]
            own = sorted(zip(shown, places(start, end)), key=lambda place: not place[0])
            yield tuple(window(text, *place) for _, place in own), sum(shown)
        else:
            yield tuple(window(text, *place) for place in places(start, end)), 0


def random_key(around: list[bytes], draw: np.random.Generator) -> tuple[list[bytes], int]:
    """A random key in the form of :func:`labelled_tokens`: alone, behind a prefix, or at the end of an address.

    It stands where an ordinary token (given by its windows) does, so that only the key tells them apart.
    """
    form = KEY_FORMS[draw.integers(len(KEY_FORMS))]
    key = "".join(form[at] for at in draw.integers(len(form), size=KEY_LENGTH + int(draw.exponential(LONGER))))
    if draw.random() < 0.3:
        key = "".join(draw.choice(list(_SMALL), draw.integers(2, 5))) + draw.choice(["_", "-"]) + key
    is_address = draw.random() < 0.3
    token = f"//host.example/path/{key}" if is_address else key
    text = around[0][:BEFORE].decode("ascii") + token + around[-1][-AFTER:].decode("ascii")
    # of an address, only the last window is sure to show the key
    windows = [window(text, *place) for place in places(BEFORE, BEFORE + len(token))][-1 if is_address else 0 :]
    return windows, len(windows)


def open_parts(start: int, end: int, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The parts of a token that no known span covers, if they are long enough to be judged."""
    for low, high, _ in [*known, (end, end, "")]:
        if min(low, end) - start >= SHORTEST:
            yield start, min(low, end)
        start = max(start, high)


TOKENS = pa.schema({"windows": pa.list_(pa.binary()), "shown": pa.int64()})
EXAMPLES = TOKENS.append(pa.field("held", pa.bool_()))


def examples(documents: DataFrame, text: str = "text") -> DataFrame:
    """(windows, shown, held): every different long token of all documents as in :func:`labelled_tokens`,
    random keys among them, and whether it is held back from training."""

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                texts = batch.column(0)[at : at + SLICE].to_pylist()
                rows = {row: None for own in texts for row in labelled_tokens(own or "")}
                yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kind) for at, kind in enumerate(TOKENS.types)], schema=TOKENS)

    found = documents.select(F.col(text).alias("text")).mapInArrow(tokens_of, "windows array<binary>, shown bigint")
    # In the order of a hash, tokens of all kinds follow each other.
    tokens = stored(found.distinct().sortWithinPartitions(F.xxhash64("windows", "shown"), "windows"), "long-tokens")
    keys = max(KEY_SHARE, KEYS / max(1, tokens.filter("shown = 0").count()))

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            draw = np.random.default_rng(zlib.crc32(b"".join(batch.column(0)[0].as_py())) if batch.num_rows else 0)
            for windows, shown, more in zip(*(column.to_pylist() for column in batch.columns), draw.poisson(keys, batch.num_rows)):
                rows.append((windows, shown))
                rows += [random_key(windows, draw) for _ in range(0 if shown else more)]
            columns = [[row[0] for row in rows], [row[1] for row in rows], draw.random(len(rows)) < HELD]
            yield pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(columns, EXAMPLES.types)], schema=EXAMPLES)

    return stored(tokens.mapInArrow(with_keys, "windows array<binary>, shown bigint, held boolean"), "secret-examples")


def train(documents: DataFrame, text: str = "text") -> Network:
    """Fit the network and its cut-off on all documents."""
    rows, network = examples(documents, text), Network()
    # Of a finding, only the windows that show it are examples.
    used = F.when(F.col("shown") > 0, F.col("shown")).otherwise(F.size("windows"))
    sums = {row["found"]: row["n"] for row in rows.groupBy((F.col("shown") > 0).alias("found")).agg(F.sum(used).alias("n")).collect()}
    if len(sums) < 2:
        network.threshold = np.inf
        return network
    before = np.inf
    for _ in range(PASSES):
        network, loss = _after_pass(rows, network, sums)
        if loss > before - GAIN:
            break
        before = loss
    network.threshold = _threshold(rows.filter("shown > 0"), network)
    return network


def _after_pass(rows: DataFrame, network: Network, sums: dict[bool, int]) -> tuple[Network, float]:
    """The network after one more pass over all examples, and its mean loss before on those held back.

    Findings and other tokens weigh the same in sum.
    """

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, judged, loss = Network(), 0, 0, 0.0
        own.state, own.steps = network.state.copy(), network.steps
        for batch in batches:
            parts: dict[bool, list[tuple[bytes, bool]]] = {True: [], False: []}
            for windows, shown, held in zip(*(column.to_pylist() for column in batch.columns)):
                parts[held] += [(each, shown > 0) for each in windows[: shown or None]]
            for held, part in parts.items():
                labels = np.array([label for _, label in part], np.float32)
                weight = np.where(labels > 0, 0.5 / sums[True], 0.5 / sums[False]) * sum(sums.values())
                if held:
                    loss += network.loss([each for each, _ in part], labels, weight)
                    judged += len(part)
                elif part:
                    own.fit([each for each, _ in part], labels, weight=weight)
                    seen += len(part)
        yield pa.RecordBatch.from_pydict({"state": [own.state.ravel()], "steps": [own.steps], "seen": [seen], "loss": [loss], "held": [judged]})

    found = rows.mapInArrow(fitted, "state array<float>, steps double, seen bigint, loss double, held bigint").collect()
    shares = np.array([row["seen"] for row in found]) / max(1, sum(row["seen"] for row in found))
    after = Network()
    after.state = (shares @ np.array([row["state"] for row in found])).reshape(after.state.shape).astype(np.float32)
    after.steps = float(shares @ [row["steps"] for row in found])
    return after, sum(row["loss"] for row in found) / max(1, sum(row["held"] for row in found))


def _threshold(findings: DataFrame, network: Network) -> float:
    """The score that RECALL of the findings held back reach; of all, if none are."""

    def scores_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rounded, so that few different scores have to be counted.
            scores = network.score_tokens(batch.column("windows").to_pylist()).astype(float).round(3)
            yield pa.RecordBatch.from_pydict({"score": scores, "held": batch.column("held")})

    scores = findings.mapInArrow(scores_of, "score double, held boolean")
    held, all_ = scores.agg(F.percentile(F.when(F.col("held"), F.col("score")), F.lit(1 - RECALL)), F.percentile("score", F.lit(1 - RECALL))).first()
    return all_ if held is None else held


def scan(text: Column | str, network: Network) -> Column:
    """All secrets of each text as an array of (start, end, kind)."""
    names = ("start", "end", "kind")

    def spans_of(texts: list[str | None]) -> pa.Array:
        found, open_tokens, shown = [], [], []
        for row, value in enumerate(texts):
            own = value or ""
            tokens = long_tokens(own)
            known = pattern_spans(own, tokens)
            found.append(known)
            for token in tokens:
                for start, end in open_parts(*token, [span for span in known if span[1] > token[0]]):
                    open_tokens.append((row, start, end))
                    shown.append([window(own, *place) for place in places(start, end)])
        for (row, start, end), score in zip(open_tokens, network.score_tokens(shown)):
            if score > network.threshold:
                found[row] = [*found[row], (start, end, "model")]
        return pa.array(
            [[dict(zip(names, span)) for span in sorted(spans, key=_order)] for spans in found],
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])),
        )

    return F.arrow_udf(by_slices(spans_of), SPANS).asNondeterministic()(text)


def mask(text: Column | str, spans: Column | str) -> Column:
    """The text with every secret replaced by ``[SECRET]``; overlapping spans give one mark."""

    def masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            for at in range(0, len(texts), SLICE):
                own, spans = (column[at : at + SLICE].to_pylist() for column in (texts, found))
                yield pa.array(map(_mask, own, spans), pa.string())

    return F.arrow_udf(masked, "string")(text, spans)


def _mask(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at : span["start"]], "[SECRET]"]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])
