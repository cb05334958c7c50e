"""Toxicity scores for disguised text: decode each odd word under a character model, then classify."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a symbol may stand for in a disguised word.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SWAP, DROP = -1.0, -1.5  # log cost of reading a symbol as a letter, or of ignoring a character
TAIL = "\"'.,;:!?#*%&$|)]}>-_~+=@"
HEAD = "\"'.,;:?#*%&[{<(-_~+="
ODD = re.compile(r"[^\W\d_][^\w\s]*[\d\W_]+[^\W\d_]|^[\d\W_]+[^\W\d_]|[^\W\d_]\d+$|(.)\1\1")
_SPACED = re.compile(r"(?<!\S)[^\W_](?: \S){2,}(?!\S)")
STEM = 5  # letters
KNOWN_WORDS = 500_000
START = "^^"
SLOTS = 1 << 20


def _slots(letters: str) -> tuple[int, int]:
    """The two slots in which a group of letters is counted."""
    code = zlib.crc32(letters.encode("utf-8", "replace"))
    return code % SLOTS, SLOTS + code // (2 ** 32 // SLOTS)


def letter_sums(words: pd.DataFrame) -> np.ndarray:
    """Uses of letter trigrams, and of the two letters before each, by slot; reads ``word`` and ``uses``."""
    groups, sums = Counter(), np.zeros(2 * SLOTS, np.int64)
    for word, n in zip(words["word"], words["uses"].tolist()):
        marked = f"^^{word}$"
        for i in range(len(marked) - 2):
            groups[marked[i:i + 3]] += n
    before = Counter()
    for letters, n in groups.items():
        before[letters[:2]] += n
    for letters, n in [*groups.items(), *before.items()]:
        for slot in _slots(letters):
            sums[slot] += n
    return sums


# The log probability of a path and its letters from last to first, each with the
# path before it, so that a step costs the same in long words.
Path = tuple[float, tuple | None]


def _readings(char: str, previous: str) -> list[tuple[str, float]]:
    """The letters a character may stand for, "" when it is ignored, with their log costs."""
    options = [(char, 0.0)] if char.isalpha() else [(x, SWAP) for x in LOOKALIKES.get(char, "")]
    if not char.isalpha() or char == previous:
        options.append(("", DROP if char != previous else DROP / 3))
    return options


def _spelt(path: tuple | None) -> str:
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


class Lexicon:
    """Words with their log probabilities, and all their beginnings."""

    def __init__(self, words: dict[str, float]):
        self.words = words
        self.beginnings = {word[:i] for word in words for i in range(1, len(word) + 1)}


class CharacterModel:
    """Smoothed letter trigrams of words, with word ends.

    They are summed in a fixed number of slots, whatever alphabets the words
    use. The smaller of a group's two sums counts, since two groups seldom share both slots.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums.astype(np.float32)

    def uses(self, letters: str) -> float:
        one, other = _slots(letters)
        return float(min(self.sums[one], self.sums[other]))

    def score(self, before: str, letter: str) -> float:
        return math.log((self.uses(before + letter) + 0.05) / (self.uses(before) + 2.0))

    def decode(self, word: str) -> str:
        """The likeliest plain spelling: Viterbi over look-alikes, ignored symbols and repeated letters."""
        paths, previous = {START: (0.0, None)}, ""
        for char in word:
            paths, previous = self._step(paths, _readings(char, previous)), char
        return _spelt(max((total + self.score(state, "$"), state, path) for state, (total, path) in paths.items())[2])

    def decode_spaced(self, letters: str, lexicon: Lexicon) -> list[str]:
        """The likeliest words of letters that stood apart: the path also chooses where words end.

        Letter trigrams alone cut many words in two, so the words of
        ``lexicon`` compete with them at their own frequency. A look-alike
        that stands alone takes a letter's place and is never ignored.
        """
        paths, previous, repeats = {START: (0.0, None)}, "", _stutters(letters)
        for char in letters:
            options = [o for o in _readings(char, previous if repeats else "") if o[0] or char not in LOOKALIKES]
            paths = self._step(paths, options, lexicon)
            ended = [(total + (lexicon.words.get(state[1:], -math.inf) if state[0] == "=" else self.score(state, "$")), state, path)
                     for state, (total, path) in paths.items() if state != START]
            if ended and (best := max(ended, key=lambda e: e[0]))[0] > paths.get(START, (-math.inf,))[0]:
                paths[START] = (best[0], (" ", best[2]))
            previous = char
        return _spelt(paths[START][1]).split()

    def _step(self, paths: dict[str, Path], options: list[tuple[str, float]], lexicon: Lexicon | None = None) -> dict[str, Path]:
        """Paths after one more character; states are the last two letters, or "=" and the beginning of a word of the lexicon."""
        step: dict[str, Path] = {}
        for state, (total, path) in paths.items():
            for letter, cost in options:
                moves = [] if state[0] == "=" and letter else [
                    (state[1] + letter, self.score(state, letter)) if letter else (state, 0.0)]
                if lexicon and letter and (state == START or state[0] == "="):
                    begun = "=" + (state[1:] if state != START else "") + letter
                    moves += [(begun, 0.0)] if begun[1:] in lexicon.beginnings else []
                for after, score in moves:
                    value = total + cost + score
                    if after not in step or value > step[after][0]:
                        step[after] = (value, (letter, path) if letter else path)
        return step


@dataclass
class ToxicityModel:
    """Weights of telling words and word stems over restored text, and the character model that restores it.

    A telling word counts when it occurs, a stem by its share of the text's
    words, since by chance a stem turns up now and then in any long text.
    """

    characters: CharacterModel
    weights: dict[str, float]
    base: float
    lexicon: Lexicon = field(default_factory=lambda: Lexicon({}), repr=False)
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def restore(self, word: str) -> str:
        """Plain spelling of one lower-case token; whole words without odd characters pass unchanged."""
        core = word.rstrip(TAIL).lstrip(HEAD)
        return self.characters.decode(core) if core and (not core.isalpha() and ODD.search(core) or _stutters(core)) else core

    def telling(self, word: str) -> tuple[str, ...]:
        """The word's features, once there are weights only those that have one."""
        plain = self.restore(word)
        names = (plain, plain[:STEM] + "-") if len(plain) > STEM else (plain,)
        return tuple(n for n in names if n in self.weights) if self.weights else names

    def features(self, text: str | None) -> dict[str, float]:
        """Values of a text's features; letters spaced apart count as the words they make up."""
        tokens = (text or "").lower().split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for token in set(tokens):
            if token not in self.known:
                self.known[token] = self.telling(token)
        found = Counter(name for names in map(self.known.__getitem__, tokens) if names for name in names)
        if text and _SPACED.search(text):
            for single, run in groupby(tokens, lambda t: len(t) == 1):
                if single and len(letters := "".join(run)) > 2 and any(map(str.isalpha, letters)):
                    # The run may also be one unknown word, with or without a one-letter word beside it.
                    parts = {*self.characters.decode_spaced(letters, self.lexicon), letters, letters[1:], letters[:-1]}
                    found.update({n for part in parts for n in self.telling(part)})
        return {name: min(3.0, 100 * n / len(tokens)) if name.endswith("-") else 1.0 for name, n in found.items()}

    def score(self, text: str | None) -> float:
        total = self.base + sum(self.weights.get(name, 0.0) * value for name, value in self.features(text).items())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _stutters(word: str) -> bool:
    return len(word) > 2 and any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))


def _passages(text: str | None) -> set[int]:
    """Hashes of about an eighth of a text's five-word passages, the same ones in every copy."""
    words = (text or "").lower().split()
    hashes = {zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(len(words) - 4)}
    return {h for h in hashes if h % 8 == 0}


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Count the letters of every plain word in ``text`` of all rows; only the sums of the slots are collected.

    Words with a letter three times in a row are left out: they are spellings to be undone.
    """
    def by_slot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(2 * SLOTS, np.int64)
        for words in batches:
            sums += letter_sums(words)
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"slot": used.astype(np.int32), "n": sums[used]})

    words = (docs.select(F.explode(F.split(F.lower("text"), r"(?U)\s+")).alias("word"))
             .where(F.col("word").rlike(r"^\p{L}++$") & ~F.col("word").rlike(r"(.)\1\1"))
             .groupBy("word").agg(F.count("*").alias("uses")))
    found = words.mapInPandas(by_slot, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(2 * SLOTS, np.int64)
    sums[found["slot"].to_numpy(np.int64)] = found["n"]
    return CharacterModel(sums)


def fit_toxicity(texts: list[str], toxic: list[int], share: float, characters: CharacterModel, rounds: int = 25) -> ToxicityModel:
    """Fit the weights on labelled texts, restored by ``characters``, by logistic regression.

    ``share`` is the true share of toxic texts, to which the sample is
    weighted back. A word or stem needs to occur in several toxic texts and
    to be rare in the others; texts that mostly repeat an earlier one are left out.
    """
    model = ToxicityModel(characters, {}, 0.0)
    seen: set[int] = set()
    rows, labels = [], []
    for text, label in zip(texts, toxic):
        passages = _passages(text)
        if not passages or len(passages & seen) <= 0.5 * len(passages):
            rows.append(model.features(text))
            labels.append(label)
        seen |= passages
    y = np.array(labels, float)
    prior = float(np.clip(share, 1e-4, 1 - 1e-4))
    model.base, model.known = float(np.log(prior / (1 - prior))), {}
    if not len(y) or y.min() == y.max():
        return model
    bad, good = y.sum(), len(y) - y.sum()
    texts_with, amount, amount_clean = Counter(), Counter(), Counter()
    for found, label in zip(rows, labels):
        (amount if label else amount_clean).update(found)
        if label:
            texts_with.update(found.keys())
    chosen = [name for name, n in texts_with.items() if n >= max(3, 0.01 * bad) and len(name) > 2
              and amount[name] / bad > 8 * (amount_clean[name] + 0.5) / good]
    if not chosen:
        return model
    x = np.array([[found.get(name, 0.0) for name in chosen] + [1.0] for found in rows])
    each = np.where(y > 0, prior / bad, (1 - prior) / good)
    w = np.r_[np.zeros(len(chosen)), model.base]
    ridge = np.r_[np.full(len(chosen), 2e-4), 1e-9]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (x * (each * p * (1 - p))[:, None]) + np.diag(ridge)
        w = w + np.clip(np.linalg.solve(slope, x.T @ (each * (y - p)) - ridge * w), -2, 2)
        w[:-1] = np.maximum(w[:-1], 0)
    model.weights = {name: float(v) for name, v in zip(chosen, w) if v > 0}
    model.base = float(w[-1])
    total = sum(len((t or "").split()) for t in texts)
    model.lexicon = Lexicon({name: math.log(texts_with[name] / total) for name in model.weights if not name.endswith("-")})
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, characters: CharacterModel, per_label: int = 1500) -> ToxicityModel:
    """Fit the weights on about ``per_label`` texts of each label, drawn by a hash of the id.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` (0
    or 1) of ``labels``; rows with a null are skipped. Ids are matched and
    drawn first, so only the drawn rows' texts are moved; their number is bounded by the parameter.
    """
    known = (docs.select("doc_id").join(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
             .where("toxic in (0, 1)"))
    counts = defaultdict(int, {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()})
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chance = F.when(F.col("toxic") == 1, per_label / max(1, counts[1])).otherwise(per_label / max(1, counts[0]))
    drawn = known.where(draw < chance)
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
              .orderBy("doc_id").toPandas())
    return fit_toxicity(sample["text"].tolist(), sample["toxic"].tolist(), counts[1] / max(1, counts[0] + counts[1]), characters)


def toxicity_column(model: ToxicityModel, text: str | Column = "text") -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, per_label: int = 1500) -> DataFrame:
    """Score every text of ``docs`` for toxicity, as ``labels`` (``doc_id, toxic``) marks it.

    Labels are learnt only for rows of ``docs`` where ``training`` holds;
    how words are spelt is learnt from all rows.
    Returns one row per input row: ``doc_id, score`` between 0 and 1. Null and
    empty texts get the score of a text without telling words; without any
    label every score is near 0.
    """
    model = train_toxicity_model(docs.where(training), labels, train_character_model(docs), per_label)
    return docs.select("doc_id", toxicity_column(model).alias("score"))
