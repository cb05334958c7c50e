"""Language identification of mixed text by a linear-chain conditional random field over words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")  # also holds signs such as ½ and Ⅷ, which are no letters
SLOTS = 1 << 16
CHAIN = 128  # words in one chain at most
BLOCK = 1 << 19  # characters labelled at a time
ROWS = 256  # texts taken out of a batch at a time
UNKNOWN = "und"
FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _words(text: str) -> list[str]:
    """Lower-case runs of letters."""
    found = WORD.findall(text.lower())
    return found if text.isascii() else [part for word in found for part in ([word] if word.isalpha() else _letters(word))]


def _letters(word: str) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in word).split()


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words in one array, and how many each word has.

    They are the word itself (lexicon), its prefixes and suffixes of one to
    three characters, and its character trigrams, borders included.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    chars = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    place = np.arange(len(chars)) - np.repeat(first, sizes)
    whole = np.add.reduceat(chars * np.cumprod(np.full(sizes.max(), FACTORS[3]))[place], first)
    heads = np.cumsum([chars[np.minimum(first + n, last)] * FACTORS[n - 1] for n in (1, 2, 3)], axis=0, dtype=np.uint64)
    tails = np.cumsum([chars[np.maximum(last - n, first)] * FACTORS[n - 1] for n in (1, 2, 3)], axis=0, dtype=np.uint64)
    once = np.stack([whole, *heads, *tails], axis=1) + np.arange(1, 8, dtype=np.uint64) * FACTORS[4]
    three = chars[:-2] * FACTORS[0] + chars[1:-1] * FACTORS[1] + chars[2:] * FACTORS[2]
    counts = once.shape[1] + sizes - 2
    out = np.empty(counts.sum(), np.uint64)
    alone = np.zeros(len(out), bool)
    alone[(np.cumsum(counts) - counts)[:, None] + np.arange(once.shape[1])] = True
    out[alone] = once.ravel()
    out[~alone] = three[place[:-2] < np.repeat(sizes, sizes)[:-2] - 2]
    return (((out ^ (out >> np.uint64(29))) * FACTORS[5]) >> np.uint64(48)).astype(np.int64) % SLOTS, counts


def _chains(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the chains that cover documents of the given word counts, in order."""
    full, rest = np.divmod(lengths, CHAIN)
    out = [np.r_[np.full(f, CHAIN), r] if r else np.full(f, CHAIN) for f, r in zip(full.tolist(), rest.tolist())]
    return np.concatenate(out).astype(np.int64) if out else np.empty(0, np.int64)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray, want_pairs: bool = False):
    """Label probabilities of each word, for many chains at once.

    ``scores`` holds the words' label scores, chain after chain, and ``steps``
    the transition scores. With ``want_pairs``, also the expected number of
    each transition.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(steps)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t in range(longest):
        at = starts[:active[t]] + t
        state = emit[at] if t == 0 else (ahead[at - 1] @ move) * emit[at]
        ahead[at] = state / state.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        state = (behind[at + 1] * emit[at + 1]) @ move.T
        behind[at] = state / state.sum(axis=1, keepdims=True)
    labels = ahead * behind
    labels /= labels.sum(axis=1, keepdims=True)
    if not want_pairs:
        return labels
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    right = behind[at] * emit[at]
    weight = 1 / np.einsum("ni,ij,nj->n", ahead[at - 1], move, right)
    return labels, move * np.einsum("ni,nj->ij", ahead[at - 1] * weight[:, None], right)


@dataclass
class LanguageModel:
    """A trained field: languages, feature weights and transition scores."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of each text's words; ``und`` and 0 without any letter."""
        shares, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for rows, parts in _blocks(texts):
            split = [_words(part) for part in parts]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            if not sizes.any():
                continue
            codes, words = pd.factorize(np.array([w for s in split for w in s], dtype=object))
            flat, lengths = word_features(words.tolist())
            scores = np.add.reduceat(self.weights[flat], np.cumsum(lengths) - lengths, axis=0)
            labels = forward_backward(scores[codes], _chains(sizes), self.steps)
            some = np.flatnonzero(sizes)
            np.add.at(shares, rows[some], np.add.reduceat(labels, (np.cumsum(sizes) - sizes)[some], axis=0))
            np.add.at(counts, rows, sizes)
        best = shares.argmax(axis=1)
        return [(self.languages[k], min(1.0, float(row[k] / n))) if n else (UNKNOWN, 0.0) for k, row, n in zip(best.tolist(), shares, counts.tolist())]


def _blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of about ``BLOCK`` characters, with their positions; longer texts are cut between words."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            word = WORD.match(text, start + BLOCK)
            end = word.end() if word else start + BLOCK
            rows.append(row)
            parts.append(text[start:end])
            size += len(parts[-1])
            start = end
            if size >= BLOCK:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if parts:
        yield np.array(rows), parts


def fit_field(texts: list[str], langs: list[str], rounds: int = 30, rate: float = 0.5, decay: float = 1e-3) -> LanguageModel:
    """Fit weights and transitions by the field's gradient; each word of a text carries the text's language."""
    languages = sorted(set(langs))
    split = [_words(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    codes, words = pd.factorize(np.array([w for s in split for w in s], dtype=object))
    truth = np.repeat([languages.index(x) for x in langs], sizes)
    model = LanguageModel(languages, np.zeros((SLOTS, len(languages))), np.zeros((len(languages),) * 2))
    if not len(codes):
        return model
    flat, counts = word_features(words.tolist())
    starts, lengths = np.cumsum(counts) - counts, _chains(sizes)
    seen_words = np.stack([np.bincount(codes, truth == k, len(words)) for k in range(len(languages))], axis=1)
    inner = np.ones(len(codes), bool)
    inner[np.cumsum(lengths) - lengths] = False
    at = np.flatnonzero(inner)
    seen_steps = np.zeros_like(model.steps)
    np.add.at(seen_steps, (truth[at - 1], truth[at]), 1)
    size_w, size_s = np.full_like(model.weights, 1e-8), np.full_like(model.steps, 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(model.weights[flat], starts, axis=0)[codes]
        labels, pairs = forward_backward(scores, lengths, model.steps, want_pairs=True)
        expected = np.stack([np.bincount(codes, labels[:, k], len(words)) for k in range(len(languages))], axis=1)
        gap = np.repeat((seen_words - expected) / len(codes), counts, axis=0)
        grad = np.stack([np.bincount(flat, gap[:, k], SLOTS) for k in range(len(languages))], axis=1) - decay * model.weights / SLOTS
        step = (seen_steps - pairs) / len(codes) - decay * model.steps
        size_w += grad ** 2
        size_s += step ** 2
        model.weights += rate * grad / np.sqrt(size_w)
        model.steps += rate * step / np.sqrt(size_s)
    return model


def train_language_model(docs: DataFrame, per_language: int = 200) -> LanguageModel:
    """Fit a model on about ``per_language`` labelled documents of each language.

    Reads ``doc_id``, ``text`` and ``lang``; rows without a text or language
    are skipped. The bound holds at every corpus size: languages are counted
    over all rows, and each one's share is drawn by a hash of the document id.
    """
    rows = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1)), np.zeros((1, 1)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < F.element_at(share, F.col("lang"))).orderBy("doc_id").toPandas()
    return fit_field(sample["text"].tolist(), sample["lang"].tolist())


def language_column(model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct column ``lang_pred, score`` of the predicted language and its share of the words."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        # A batch may hold thousands of long texts, so few of them become Python strings at a time.
        found = [x for i in range(0, len(texts), ROWS) for x in model.label(texts[i:i + ROWS].to_pylist())]
        columns = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, training: Column, per_language: int = 200) -> DataFrame:
    """Predict the language of every text, learning from the rows where ``training`` holds.

    Returns one row per input row: ``doc_id, lang_pred, score``. Texts that
    are null or have no letter are ``und`` with score 0. Without any labelled
    row every text is ``und``.
    """
    model = train_language_model(docs.where(training), per_language)
    return docs.select("doc_id", language_column(model).alias("found")).select("doc_id", "found.*")
