"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike by the letter sequences they share, gaps allowed but
discounted, so ``i-d-i-o-t`` and ``idiiot`` stay close to ``idiot``. The
kernel is approximated by its values against a few landmark words (Nyström's
method), which leaves a linear machine. It is trained on labelled texts: a clean
one has only clean words, and a toxic one has at least one toxic word, the
worst by the machine's own judgement.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.llm.words import slices, words_of

# Labelled documents of each class that a model is fitted on, at most about.
SAMPLE_DOCS = 3000

# Clean words among the landmarks; of insults there are as many as it takes.
CLEAN_LANDMARKS = 10
SUBSEQUENCE = 3
DECAY = 0.5

# Kernels may be multiplied; a power makes words that share only some letters less alike.
POWER = 3

# Marks both ends of a word, so that how it begins and ends counts as letters do.
END = "\x02"

# Landmarks are less alike than this.
ALIKE = 0.5

# A telling word this close to a landmark needs none of its own.
COVERED = 0.15

# Letters that a stem has at least.
STEM = 4

# A stem tells nothing of its own if a surer longer one has this share of its toxic documents.
TOLD = 0.8

# How much more a toxic word counts in training than a clean one.
POSITIVE_WEIGHT = 5.0

# Longer words are compared in overlapping windows of this many letters.
WINDOW = 20

# Words that the machine is trained on at a time.
ROWS_AT_ONCE = 20_000

MARKS = r"[^\pL\pN]+"

# Words whose score a worker remembers; beyond this it starts afresh.
REMEMBERED = 300_000


def _codes(words: list[str]) -> np.ndarray:
    """Letters of words as numbers, one row each, padded with 0."""
    width = max(map(len, words), default=1) or 1
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.int32)


def _raw_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Discounted common subsequences of each word of ``left`` with each of ``right``."""
    decay, width = np.float32(DECAY), right.shape[1]
    # Longest first: the words that reach a place are then the first so many of all.
    order = np.argsort(-np.count_nonzero(right, axis=1), kind="stable")
    other = right[order]
    reach = np.count_nonzero(other, axis=0).tolist()
    shape = (len(right), len(left))
    # partial[i][j]: common subsequences of i letters in the letters so far and
    # the first j letters of the other word, discounted up to both ends. It is
    # 0 for j < i and only kept for words with a letter at j.
    partial = [[np.ones(shape, np.float32)] * width] + [[np.zeros((n, len(left)), np.float32) for n in reach] for _ in range(SUBSEQUENCE - 1)]
    total = np.zeros(shape, np.float32)
    for letters in np.ascontiguousarray(left.T):
        same = [(other[:n, j, None] == letters) * (decay * decay) for j, n in enumerate(reach)]
        for j in range(SUBSEQUENCE - 1, width):
            total[: reach[j]] += same[j] * partial[-1][j]
        for i in range(SUBSEQUENCE - 1, 0, -1):
            run = np.zeros(shape, np.float32)
            for j in range(i - 1, width - 1):
                n = reach[j + 1]
                run = run[:n]
                run *= decay
                run += same[j][:n] * partial[i - 1][j][:n]
                partial[i][j + 1] *= decay
                partial[i][j + 1] += run
    out = np.empty(shape[::-1], np.float32)
    out[:, order] = total.T
    return out


def _self_kernel(words: np.ndarray) -> np.ndarray:
    return np.array([_raw_kernel(w[None], w[None])[0, 0] for w in words])


@cache
def _typical_norm(length: int) -> float:
    """The norm of a word of so many letters, all different."""
    return float(np.sqrt(max(_self_kernel(np.arange(1, length + 1, dtype=np.int32)[None])[0], 1e-9)))


@cache
def _norm(landmark: str) -> np.float32:
    """The norm of a landmark; every slice of texts is compared with the same ones."""
    return np.sqrt(np.maximum(_self_kernel(_codes([END + landmark])), 1e-9))[0]


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words with landmarks, about 1 for equal ones.

    A landmark that is a whole word ends with ``END``, a stem doesn't.
    """
    right = _codes([f"{END}{w}" for w in landmarks])
    norm, letters = np.array([_norm(w) for w in landmarks], np.float32), np.unique(right[right != 0])
    out = np.zeros((len(words), len(landmarks)), np.float32)
    lengths = np.fromiter(map(len, words), np.int32, len(words)) + 2
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(words), 2000):
        rows = order[at : at + 2000]
        left = _codes([f"{END}{words[i]}{END}" for i in rows])
        # Words with fewer letters of any landmark have no subsequence in common with one.
        able = np.isin(left, letters).sum(axis=1) >= SUBSEQUENCE
        if able.any():
            out[rows[able]] = _raw_kernel(left[able], right) / norm
    # A word's own norm is that of its length when all its letters differ;
    # this depends on nothing else, and inserted letters cost little by it.
    typical = np.array([_typical_norm(n) for n in lengths.tolist()], np.float32)
    return (out / typical[:, None]) ** POWER


def _among(landmarks: list[str]) -> np.ndarray:
    """Kernel values of landmarks with each other."""
    codes = _codes([f"{END}{w}" for w in landmarks])
    norm = np.array([_norm(w) for w in landmarks], np.float32)
    return (_raw_kernel(codes, codes) / norm / norm[:, None]).astype(float) ** POWER


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset.

    Rows are taken some thousands at a time, so that little more than ``x`` is held.
    """
    w = np.zeros(x.shape[1] + 1)
    for _ in range(30):
        square, side = penalty * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), ROWS_AT_ONCE):
            part = slice(at, at + ROWS_AT_ONCE)
            inside = (weight[part] > 0) & (y[part] * (x[part] @ w[:-1] + w[-1]) < 1)
            held = np.hstack([x[part][inside], np.ones((inside.sum(), 1))])
            weighted = held * weight[part][inside, None]
            square += weighted.T @ held
            side += weighted.T @ y[part][inside]
        new = np.linalg.solve(square, side)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_logistic(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, with a slight pull to a slope of 1."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1, x.T @ (p - toxic) + 0.1 * (w - [1.0, 0.0]))
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


@dataclass(frozen=True)
class Model:
    """Landmarks with their weights; a word's margin is positive if it is toxic.

    ``slope`` and ``shift`` turn a text's worst margin into a probability.
    """

    landmarks: list[str]
    weights: np.ndarray
    offset: float
    slope: float = 4.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Margin of every word; the worst window counts in long ones."""
        if not words or not self.landmarks:
            return np.full(len(words), self.offset)
        cut = [[w] if len(w) <= WINDOW else [w[i : i + WINDOW] for i in range(0, len(w) - WINDOW // 2, WINDOW // 2)] for w in words]
        flat = similarities([p for parts in cut for p in parts], self.landmarks) @ self.weights + self.offset
        starts = np.cumsum([0, *map(len, cut)])[:-1]
        return np.maximum.reduceat(flat, starts)


def _plain(words: pa.Array) -> list[str]:
    """Words in lower case without the marks around and between their letters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), MARKS, "").to_numpy(zero_copy_only=False).tolist()


def _pick_landmarks(ranked: list[str], alike: float) -> list[str]:
    """The first stems and words of a ranking, leaving out those close to an earlier one."""
    picked: list[str] = []
    while ranked:
        picked.append(ranked[0])
        near = similarities([w.removesuffix(END) for w in ranked], picked[-1:])[:, 0]
        ranked = [w for w, value in zip(ranked[1:], near[1:]) if value < alike]
    return picked


def fit(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit a model on about ``sample_docs`` documents of each class, drawn by the hash of their text.

    Each document is reduced to its distinct words before it is gathered. Rows
    with a null text or label are ignored. Without toxic rows, or without
    clean ones, the model calls nothing toxic.
    """
    rows = labelled.select(F.col(text_col).alias("text"), (F.col(toxic_col) > 0).alias("toxic")).where("text IS NOT NULL AND toxic IS NOT NULL")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return Model([], np.zeros(0), -1.0)
    n = F.when(F.col("toxic"), counts[True]).otherwise(counts[False])
    drawn = rows.where(F.pmod(F.xxhash64("text"), n) < sample_docs).distinct()
    sample = drawn.select("toxic", F.sha2("text", 256).alias("order"), F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+")).alias("words")).toArrow()
    sample = sample.sort_by("order").drop_columns("order").combine_chunks()
    return fit_bags(Bags.of(sample["words"].combine_chunks()), sample["toxic"].to_numpy())


def fit_texts(toxic_texts: list[str], clean_texts: list[str]) -> Model:
    """Fit a model on texts of both classes."""
    words = pc.ascii_split_whitespace(pa.array([*toxic_texts, *clean_texts], pa.string()))
    return fit_bags(Bags.of(words), np.repeat([True, False], [len(toxic_texts), len(clean_texts)]))


@dataclass
class Bags:
    """The distinct words of many documents, as numbers: document ``i`` has ``codes[ends[i]:ends[i + 1]]``."""

    words: list[str]
    codes: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> Bags:
        """Number the plain words of documents given as lists of words."""
        raw = lists.flatten().dictionary_encode()
        kinds, words = pd.factorize(np.array(_plain(raw.dictionary), object), sort=True)
        owner = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        cells = np.unique(owner * max(1, len(words)) + kinds[raw.indices.to_numpy()])
        owner, codes = np.divmod(cells, max(1, len(words)))
        real = np.array([w != "" for w in words], bool)[codes] if len(words) else np.zeros(0, bool)
        return cls(words.tolist(), codes[real].astype(np.int32), np.searchsorted(owner[real], np.arange(len(lists) + 1)))

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, at: int) -> np.ndarray:
        return self.codes[self.ends[at] : self.ends[at + 1]]

    def documents(self, chosen: np.ndarray) -> np.ndarray:
        """In how many of the chosen documents each word stands."""
        return np.bincount(self.codes[np.repeat(chosen, np.diff(self.ends))], minlength=len(self.words))

    def most(self, value: np.ndarray, least: float) -> np.ndarray:
        """The greatest value of a word in each document, ``least`` for those without words."""
        out, filled = np.full(len(self), least), np.diff(self.ends) > 0
        out[filled] = np.maximum.reduceat(value[self.codes], self.ends[:-1][filled])
        return out


def _first_copies(bags: Bags, chosen: np.ndarray) -> np.ndarray:
    """The chosen documents that don't share half their words with an earlier one.

    Each word of a text copied often would otherwise seem to tell its class.
    """
    factors = np.random.default_rng(1).integers(1, 1 << 62, 12, dtype=np.uint64) | np.uint64(1)
    hashes = np.array([zlib.crc32(w.encode("utf-8", "replace")) + 1 for w in bags.words], np.uint64)
    kept, seen = np.zeros(len(bags), bool), {}
    for at in np.flatnonzero(chosen & (np.diff(bags.ends) > 0)):
        words = bags[at]
        least = (hashes[words][:, None] * factors >> np.uint64(20)).min(axis=0).reshape(4, 3).tolist()
        marks = [(k, *part) for k, part in enumerate(least)]
        near = {other for mark in marks for other in seen.get(mark, ())}
        both = ((other, len(np.intersect1d(words, bags[other], assume_unique=True))) for other in near)
        if any(2 * n >= len(words) + len(bags[other]) - n for other, n in both):
            continue
        kept[at] = True
        for mark in marks:
            seen.setdefault(mark, []).append(at)
    return kept


def _stems(word: str) -> list[str]:
    """How a word begins, from ``STEM`` letters on; last the whole word with its end."""
    return [*(word[:n] for n in range(STEM, len(word) + 1)), word + END]


def _count_stems(bags: Bags, toxic: np.ndarray, clean: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The stems of toxic documents, with the toxic and the clean documents that have each."""
    number: dict[str, int] = {}
    for at in np.flatnonzero(bags.documents(toxic)).tolist():
        for stem in _stems(bags.words[at]):
            number.setdefault(stem, len(number))
    # Stems of word i are found[ends[i]:ends[i + 1]].
    found, ends = array("i"), array("q", [0])
    for word in bags.words:
        found.extend(number[stem] for stem in _stems(word) if stem in number)
        ends.append(len(found))
    found = np.frombuffer(found, np.int32) if found else np.zeros(0, np.int32)
    counts = []
    for chosen in (toxic, clean):
        total = np.zeros(len(number), np.int64)
        for at in np.flatnonzero(chosen):
            parts = [found[ends[w] : ends[w + 1]] for w in bags[at]]
            total[np.unique(np.concatenate(parts))] += 1
        counts.append(total)
    return list(number), *counts


def _telling(stems: list[str], toxic: np.ndarray, clean: np.ndarray, common: float) -> list[str]:
    """Stems and words that stand in toxic documents more often than chance explains, most frequent there first.

    ``common`` is the share of toxic documents. Inflected forms of an insult
    may each be too rare to tell; together, by their stem, they do. A stem that
    tells little beyond a surer word or stem that begins with it is left out.
    """
    share = toxic / np.maximum(1, toxic + clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = toxic * np.log(share / common) + np.where(clean > 0, clean * np.log((1 - share) / (1 - common)), 0)
    # Only stems that stand in several documents can tell at all, so only they count as tries.
    least = np.log(max(1, (toxic > 4).sum())) + 2
    sure = np.flatnonzero((share > common) & (gain > least)).tolist()
    told, telling = Counter(), []
    for at in sorted(sure, key=lambda k: (-gain[k], -len(stems[k]), stems[k])):
        stem, docs = stems[at], int(toxic[at])
        if told[stem] >= TOLD * docs:
            continue
        telling.append((-docs, len(telling), stem))
        for n in range(STEM, len(stem)):
            told[stem[:n]] = max(told[stem[:n]], docs)
    return [stem for *_, stem in sorted(telling)]


def fit_bags(bags: Bags, toxic: np.ndarray) -> Model:
    """Fit a model on the distinct words of labelled documents."""
    toxic_docs, clean_docs = bags.documents(toxic), bags.documents(~toxic)
    own = [_first_copies(bags, chosen) for chosen in (toxic, ~toxic)]
    telling = _telling(*_count_stems(bags, *own), own[0].sum() / max(1, own[0].sum() + own[1].sum()))
    landmarks = _pick_landmarks(telling, COVERED)
    if not landmarks:
        return Model([], np.zeros(0), -1.0)
    tells = set(telling)
    # Each word is compared with each landmark once; ``known`` has a column for each.
    known = similarities(bags.words, landmarks)
    clean = clean_docs > 0
    # Clean words close to the suspects tell the machine where to stop.
    close = np.where(clean & [w + END not in tells for w in bags.words], known.max(axis=1), -1)
    for _ in range(CLEAN_LANDMARKS):
        if close.max(initial=-1) < 0:
            break
        landmarks.append(bags.words[int(close.argmax())] + END)
        near = similarities(bags.words, landmarks[-1:])
        known, close = np.hstack([known, near]), np.where(near[:, 0] < ALIKE, close, -1)
        close[bags.words.index(landmarks[-1][:-1])] = -1
    # Nyström's map: kernel values, scaled by the inverse root of the landmarks' own.
    value, vector = np.linalg.eigh(_among(landmarks))
    scale = (vector / np.sqrt(np.maximum(value, 1e-2))) @ vector.T
    x = (known @ scale.astype(np.float32)).astype(np.float32)
    evidence = np.array([n > 0 and c < 0.02 * n and not tells.isdisjoint(_stems(w)) for w, n, c in zip(bags.words, toxic_docs.tolist(), clean_docs.tolist())])
    for _ in range(3):
        w = _fit_machine(x, np.where(evidence, 1.0, -1.0), np.where(evidence, POSITIVE_WEIGHT, clean * 1.0))
        margin = x @ w[:-1] + w[-1]
        # The worst word of each toxic document is evidence too, if the
        # machine agrees; clean documents never hold it.
        worst = bags.most(np.where(clean, -9.0, margin), -9.0)[toxic]
        evidence |= np.isin(margin, worst[worst > 0]) & ~clean
    slope, shift = _fit_logistic(bags.most(margin, -1.0), toxic.astype(float))
    return Model(landmarks, scale @ w[:-1], float(w[-1]), slope, shift)


def _spelled_out(codes: np.ndarray, owner: np.ndarray, single: np.ndarray, letters: list[str]) -> list[tuple[int, str]]:
    """Runs of three or more one-letter words, each joined to one word, with the text it is in."""
    one = np.flatnonzero(single[codes])
    if not len(one):
        return []
    breaks = np.flatnonzero((np.diff(one) != 1) | (np.diff(owner[one]) != 0)) + 1
    return [(owner[run[0]], "".join(letters[c] for c in codes[run])) for run in np.split(one, breaks) if len(run) > 2]


class _Scorer:
    """Scores texts and remembers the margins of words."""

    def __init__(self, model: Model):
        self.model, self.known = model, {"": -9.0}

    def _margins(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {"": -9.0}
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            self.known.update(zip(new, self.model.margins(new).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), float, len(words))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = words_of(texts)
        listed, owner = _plain(words.distinct), words.owners
        worst = np.full(len(texts), -9.0)
        if len(words.codes):
            filled = words.counts > 0
            worst[filled] = np.maximum.reduceat(self._margins(listed)[words.codes], words.bounds[:-1][filled])
        single = np.fromiter((len(w) == 1 for w in listed), bool, len(listed))
        if spelled := _spelled_out(words.codes, owner, single, listed):
            np.maximum.at(worst, [at for at, _ in spelled], self._margins([w for _, w in spelled]))
        return 1 / (1 + np.exp(-(self.model.slope * worst + self.model.shift)))


def _score(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    scorer = _Scorer(model)
    for batch in slices(batches):
        yield pa.record_batch({"id": batch.column("id"), "score": pa.array(scorer(batch.column("text")))})


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text, 0 to 1: ``id_col, score``.

    A text is as toxic as its worst word; letters spelled out with spaces
    between them are read as one word. One half is the machine's border. Null
    and empty texts score 0 or nearly so; repeated rows and null ids give one
    row each.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(lambda b: _score(b, model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: Model, below: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores less than ``below``."""
    def kept(batches):
        scorer = _Scorer(model)
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(scorer(batch.column(text_col)) < below))

    return docs.mapInArrow(kept, docs.schema)
