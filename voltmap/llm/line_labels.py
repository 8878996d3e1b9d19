"""Quality rules: lines labelled as content or boilerplate by a linear-chain random field.

Each line with a word gets a few simple measures (length, capitals, signs, digits,
ending, repetition).  A two-state conditional random field, trained on labelled
documents, scores states and their succession; Viterbi decoding finds the most likely
sequence.  A document stays if most of its words lie in content lines, unless it fails
one of two fixed rules first: too few words, or too much repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import fresh_name, stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules, and the bounds of the labelled sample that trains the field."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5
    max_labelled: int = 3_000
    max_lines: int = 200
    steps: int = 150
    seed: int = 23


@dataclass(frozen=True)
class LineField:
    """Weights of the states (boilerplate, content) by measure, and of their successions."""

    states: np.ndarray
    moves: np.ndarray


def _byte_class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars)] = 1
    return table


_SPACE = _byte_class(SPACES.encode())
_CLASSES = [_byte_class(bytes(range(65, 91))), _byte_class(bytes(range(97, 123)) + bytes(range(128, 256))),
            _byte_class(b"0123456789"), _byte_class(b"#*$%&|<>!{}[]=~^_\\/+@")]
_ENDS = _byte_class(b".!?:;\"'")


def line_measures(data: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Measures and word counts of the lines that have a word, and these lines."""
    codes = np.frombuffer(data, np.uint8)
    space = _SPACE[codes]
    begins = np.concatenate([[0], np.flatnonzero(codes == 10) + 1])
    starts_word = (1 - space) * np.concatenate([[1], space[:-1]]) if len(codes) else space
    # A closing zero lets the last, possibly empty line be summed like the others.
    sums = lambda x: np.add.reduceat(np.append(x, 0), begins)
    words = sums(starts_word)
    used = np.flatnonzero(words)
    if not len(used):
        return np.zeros((0, 10)), words[used], []
    ends = np.append(begins[1:] - 1, len(codes))[used]
    lines = [data[a:b] for a, b in zip(begins[used].tolist(), ends.tolist())]
    words, seen, again = words[used], set(), []
    for line in lines:
        again.append(line in seen)
        seen.add(line)
    letters = np.maximum(sums(1 - space)[used], 1)
    upper, lower, digits, signs = (sums(table[codes])[used] / letters for table in _CLASSES)
    last = np.array([_ENDS[line.rstrip()[-1]] for line in lines])
    return np.stack([np.ones(len(words)), np.log1p(words) / 4, upper, lower, digits, signs,
                     np.minimum(letters / words / 10, 3), np.minimum(signs * letters / words, 2), last,
                     np.array(again, float)], axis=1), words, lines


def viterbi(field: LineField, measures: np.ndarray) -> np.ndarray:
    """The most likely state of every line: 1 content, 0 boilerplate; content where both are equal."""
    if not len(measures):
        return np.zeros(0, np.int64)
    (m00, m01), (m10, m11) = field.moves.tolist()
    back = []
    zero = one = 0.0
    for at, (s0, s1) in enumerate((measures @ field.states.T).tolist()):
        if at:
            a, b, c, d = zero + m00, one + m10, zero + m01, one + m11
            back.append((b >= a, d >= c))
            zero, one = (b if b >= a else a), (d if d >= c else c)
        zero, one = zero + s0, one + s1
    state = int(one >= zero)
    path = [state]
    for steps in reversed(back):
        state = int(steps[state])
        path.append(state)
    return np.array(path[::-1])


def _sum_out(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(examples: list[tuple[np.ndarray, int, float]], steps: int) -> LineField:
    """Fit the field by gradient ascent on the likelihood of examples: lines that share a label, and their weight."""
    examples = sorted(examples, key=lambda e: -len(e[0]))
    width, longest = examples[0][0].shape[1], len(examples[0][0])
    x, real = np.zeros((len(examples), longest, width)), np.zeros((len(examples), longest), bool)
    for i, (measures, *_) in enumerate(examples):
        x[i, :len(measures)], real[i, :len(measures)] = measures, True
    label, weight = (np.array([example[i] for example in examples]) for i in (1, 2))
    reach = real.sum(0).tolist()  # documents with a line at each place; they come first
    # Both classes, and long and short documents, count alike.
    share = weight / real.sum(1) / np.maximum(np.bincount(label, weight, minlength=2), 1)[label]
    states, moves = np.zeros((2, width)), np.zeros((2, 2))
    speed = [np.zeros_like(states), np.zeros_like(moves)]
    for _ in range(steps):
        score = x @ states.T
        forward, backward = np.where(real[..., None], score, -np.inf), np.zeros_like(score)
        for t in range(1, longest):
            n = reach[t]
            forward[:n, t] += _sum_out(forward[:n, t - 1, :, None] + moves, 1)
        for t in range(longest - 1, 0, -1):
            n = reach[t]
            backward[:n, t - 1] = _sum_out(moves + (score[:n, t] + backward[:n, t])[:, None, :], 2)
        ends = forward[np.arange(len(x)), real.sum(1) - 1]
        total = _sum_out(ends, 1)
        belief = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :]
                      - total[:, None, None, None]) * real[:, 1:, None, None]
        truth = np.eye(2)[label]
        gap = (truth[:, None] * real[..., None] - belief) * share[:, None, None]
        g_states = np.einsum("dts,dtf->sf", gap, x) - 1e-3 * states
        expected = np.einsum("dtab,d->ab", pair, share)
        g_moves = np.diag(np.bincount(label, share * (real.sum(1) - 1), 2)) - expected - 1e-1 * moves
        speed = [0.9 * speed[0] + g_states, 0.9 * speed[1] + g_moves]
        states, moves = states + speed[0], moves + 0.1 * speed[1]
    return LineField(states, moves)


def fit(docs: DataFrame, labels: DataFrame, rules: Rules = Rules()) -> LineField:
    """Train on at most ``max_labelled`` labelled documents.

    A document's quality label stands for all of its lines; each run of ``max_lines`` lines is an
    example of its own, and all runs of a document together weigh as much as a short document.  Of
    several texts with one doc_id the first in order counts.  Without documents of both labels
    every line counts as content.
    """
    order = F.xxhash64(F.lit(rules.seed), "label_id")
    each = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
            .groupBy(F.col("doc_id").alias("label_id")).agg(F.min("quality").alias("good")))
    half = rules.max_labelled // 2
    chosen = stored(each.where("good > 0").orderBy(order, "label_id").limit(half).unionByName(
        each.where("good <= 0").orderBy(order, "label_id").limit(half)), "labelled-lines")
    # At most max_labelled short rows.
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["label_id"]).select("label_id", "good", docs["text"])
    texts = texts.groupBy("label_id", "good").agg(F.min("text").alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_measures((text or "").encode())[0] for text in batch["text"]]
            yield pd.DataFrame({"good": batch["good"], "measures": [m.ravel().tolist() for m in found]})

    rows = texts.mapInPandas(measure, "good int, measures array<double>").collect()
    width = line_measures(b"x")[0].shape[1]
    examples = []
    for row in rows:
        lines = np.reshape(row["measures"], (-1, width))
        parts = np.array_split(lines, -(-len(lines) // rules.max_lines)) if len(lines) else []
        examples += [(part, int(row["good"] > 0), 1 / len(parts)) for part in parts]
    examples.sort(key=lambda e: (e[1], e[0].tolist()))
    if {y for _, y, _ in examples} != {0, 1}:
        states = np.zeros((2, width))
        states[1, 0] = 1
        return LineField(states, np.zeros((2, 2)))
    return train(examples, rules.steps)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, n)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * np.int64(len(numbers)) + ids[2:]
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    twice = times[at] > 1
    marked = np.zeros(n, bool)
    for shift in range(3):
        marked[shift:n - 2 + shift] |= twice
    return int(marked.sum())


def text_measures(text: str, field: LineField) -> tuple[int, int, int, int, int, float]:
    data = text.encode()
    measures, line_words, lines = line_measures(data)
    words = data.split()
    content = line_words @ viterbi(field, measures) / len(words) if words else 0.0
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), float(content))


def verdict(text: Column, field: LineField, rules: Rules = Rules()) -> Column:
    """A struct for each whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    content_share, base_failed and kept.  A missing or empty text has no words and fails."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "content_share double, base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([text_measures(text or "", field) for text in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])
        rows["base_failed"] = ((rows["n_words"] < rules.min_words)
                               | (100 * rows["n_repeat_words"] > rules.max_repeat_percent * rows["n_words"]))
        rows["kept"] = ~rows["base_failed"] & (rows["content_share"] >= rules.min_content_share)
        return rows

    return judge(text)


def keep_content(docs: DataFrame, labels: DataFrame, rules: Rules = Rules(),
                 examples: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    ``examples`` has the labelled documents if ``docs`` no longer has them all: where an
    earlier selection took the bad ones out, nothing would show what boilerplate is.
    """
    found = fresh_name(docs, "line_verdict")
    field = fit(docs if examples is None else examples, labels, rules)
    return docs.withColumn(found, verdict(docs["text"], field, rules)).where(F.col(found)["kept"]).drop(found)
