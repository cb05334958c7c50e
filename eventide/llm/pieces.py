"""SentencePiece encoding and decoding on a lattice of word pieces."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.quality import let

MARK = "▁"  # stands for a space
WORDS = 5000  # encoded at a time, so that their lattice stays in the processor's cache
FEW = 50  # words whose last matches are taken one by one


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """The vocabulary, whose size is fixed by the model: ``piece, id, cost, bytes``.

    ``cost`` gives the order of merges, cheapest first; ``bytes`` is what the
    piece spells, in hexadecimal. The pieces of single bytes have a null ``piece``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(None if model.is_byte(i) else model.id_to_piece(i), i, -model.get_score(i),
             model.id_to_piece(i)[3:5] if model.is_byte(i) else model.id_to_piece(i).replace(MARK, " ").encode().hex().upper())
            for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "id", "cost", "bytes"]), "piece string, id int, cost double, bytes string")


class Vocabulary(NamedTuple):
    """Pieces as a tree of their beginnings.

    ``levels`` has the sorted links of each depth, ``parent << 21 | character``,
    and the number of the first node they lead to. ``ids`` and ``ranks`` are
    those of the piece that ends at a node, -1 if none does.
    """

    levels: list[tuple[np.ndarray, int]]
    ids: np.ndarray
    ranks: np.ndarray
    first_byte: int


def vocabulary(pieces: pd.DataFrame) -> Vocabulary:
    """The tree of a ``piece_table``, whose ranks follow the order of merges."""
    first_byte = pieces.loc[pieces["piece"].isna() & (pieces["bytes"] == "00"), "id"].min()
    pieces = pieces[pieces["piece"].notna()]
    size = pieces["piece"].str.len().to_numpy()
    chars = np.zeros((len(pieces), size.max()), np.int64)
    chars[np.arange(size.max()) < size[:, None]] = [*map(ord, "".join(pieces["piece"]))]
    rank = np.unique(pieces["cost"], return_inverse=True)[1]
    node, count, levels = np.zeros(len(pieces), np.int64), 1, []
    for depth in range(size.max()):
        longer = size > depth
        links, place = np.unique(node[longer] << 21 | chars[longer, depth], return_inverse=True)
        levels.append((links, count))
        node[longer] = count + place
        count += len(links)
    ids, ranks = np.full((2, count), -1)
    ids[node], ranks[node] = pieces["id"], rank
    return Vocabulary(levels, ids, ranks, first_byte)


def _offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the texts in their bytes, and these bytes."""
    borders = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]
    return borders - borders[0], data


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words with the spaces before them, as the model sees them, and the borders of the texts among them.

    No piece reaches from one word into the next.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    marked = pc.binary_join_element_wise(MARK, pc.replace_substring(texts, " ", MARK), "")
    borders, data = _offsets(pc.if_else(pc.equal(texts, ""), "", marked))
    a, b, c = MARK.encode()
    marks = np.flatnonzero(data == a)
    marks = marks[(data[marks + 1] == b) & (data[marks + 2] == c)]
    first = np.diff(marks, prepend=-9) != 3
    first[np.searchsorted(marks, borders[:-1][np.diff(borders) > 0])] = True
    starts = marks[first]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    return np.searchsorted(starts, borders), words


def _lattice(chars: np.ndarray, word: np.ndarray, ends: np.ndarray, tree: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places where a piece matches: first character, end and node, word by word in the order of merges."""
    at, node, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
    left = ends[word] - at
    for depth, (links, count) in enumerate(tree.levels):
        inside = left[at] > depth
        at, node = at[inside], node[inside]
        link = node << 21 | chars[at + depth]
        place = np.minimum(np.searchsorted(links, link), len(links) - 1)
        known = links[place] == link
        at, node = at[known], place[known] + count
        piece = tree.ids[node] >= 0
        found.append((at[piece], node[piece]))
    # Put the matches that end at the same character side by side, short ones first, which settles the order of equal ranks.
    matches = sum(np.bincount(at + size, minlength=len(chars)) for size, (at, _) in enumerate(found))
    free = np.cumsum(matches) - matches
    start, end, node = np.empty((3, matches.sum()), np.int64)
    for size, (at, nodes) in enumerate(found):
        place = free[at + size]
        start[place], end[place], node[place] = at, at + size + 1, nodes
        free[at + size] += 1
    order = np.argsort(word[start] << 32 | tree.ranks[node], kind="stable")
    return start[order], end[order], node[order]


def encode_words(words: pa.Array, tree: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in one array, exactly as the model's own merges give them, and the borders of the words in it.

    The places where pieces match a word are its lattice. The model ranks
    pieces by merge order, so the fold takes the matches in that order and
    joins two current pieces where a match covers exactly these; what remains
    are the word's pieces. A character without a piece is spelt in bytes. The
    n-th matches of all words are taken at once.
    """
    borders, data = _offsets(words)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each character starts
    borders = np.searchsorted(byte, borders)
    word = np.repeat(np.arange(len(words)), np.diff(borders))
    start, end, node = _lattice(chars, word, borders[1:], tree)

    single = end == start + 1
    ids = np.full(len(chars), -1)  # of the piece that starts at a character
    ids[start[single]] = tree.ids[node[single]]
    start, end, node = start[~single], end[~single], node[~single]
    after = np.append(np.arange(1, len(chars) + 1), [-1, -1])  # end of the piece that starts at a character, -1 inside a piece
    matches = np.bincount(word[start], minlength=len(words))
    first = np.cumsum(matches) - matches
    most = np.argsort(-matches, kind="stable")
    matches, first = matches[most], first[most]
    step, active = 0, np.count_nonzero(matches)
    while active > FEW:
        m = first[:active] + step
        middle = after[start[m]]
        m = m[after[middle] == end[m]]
        after[after[start[m]]] = -1
        after[start[m]], ids[start[m]] = end[m], tree.ids[node[m]]
        step += 1
        active = np.searchsorted(-matches, -step)
    view = memoryview(after)
    for i in range(active):
        rest = slice(first[i] + step, first[i] + matches[i])
        for s, e, n in zip(start[rest].tolist(), end[rest].tolist(), node[rest].tolist()):
            middle = view[s]
            if view[middle] == e:
                view[middle], view[s], ids[s] = -1, e, tree.ids[n]

    begins = np.flatnonzero(after[:-2] >= 0)
    ids = ids[begins]
    size = np.where(ids < 0, byte[begins + 1] - byte[begins], 1)
    ends = np.append(0, np.cumsum(size))
    spelt = np.repeat(ids < 0, size)
    ids = np.repeat(ids, size)
    ids[spelt] = data[(np.arange(len(ids)) + np.repeat(byte[begins] - ends[:-1], size))[spelt]] + tree.first_byte
    return ids.astype(np.int32), ends[np.searchsorted(begins, borders)]


def _encoder(tree: Vocabulary, common_words: int) -> Callable[[pa.Array], pa.Array]:
    """Function that gives the ids of texts and remembers those of the first ``common_words`` different words."""
    known, known_ids, known_places = pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(texts: pa.Array) -> pa.Array:
        nonlocal known, known_ids, known_places
        borders, words = split_words(texts)
        words = words.dictionary_encode()
        place = pc.index_in(words.dictionary, known)
        new = words.dictionary.filter(place.is_null())
        parts, places = [known_ids], [known_places]
        for at in range(0, len(new), WORDS):
            ids, ends = encode_words(new.slice(at, WORDS), tree)
            parts.append(ids)
            places.append(places[-1][-1] + ends[1:])
        ids, places = np.concatenate(parts), np.concatenate(places)
        place = place.fill_null(-1).to_numpy()
        word = np.where(place < 0, len(known) + np.cumsum(place < 0) - 1, place)[words.indices.to_numpy()]

        size = np.diff(places)[word]
        ends = np.append(0, np.cumsum(size))
        taken = np.arange(ends[-1]) + np.repeat(places[word] - ends[:-1], size)
        if len(known) < common_words:
            known = pa.concat_arrays([known, new.slice(0, common_words - len(known))])
            known_places = places[:len(known) + 1]
            known_ids = ids[:known_places[-1]]
        return pa.ListArray.from_arrays(ends[borders].astype(np.int32), ids[taken])

    return encode


def encode_documents(docs: DataFrame, model_file: str | None = None, common_words: int = 400_000) -> DataFrame:
    """Piece ids of every whole text.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``
    and ``ids``, empty for a null or empty text. Texts are encoded where they
    are read, so that neither they nor their ids are moved. Each different
    word of a batch of texts is encoded once on its lattice, and a task
    remembers the ids of ``common_words`` words for its next batches.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tree = vocabulary(piece_table(docs.sparkSession, model_file).toPandas())
    return docs.select("doc_id", F.arrow_udf(_encoder(tree, common_words), "array<int>")("text").alias("ids"))


def decoded(pieces: DataFrame, ids: str | Column = "ids") -> Column:
    """Text of piece ids: each id is looked up in the vocabulary and their bytes are put together in order; unknown ids give nothing.

    The vocabulary, whose size is fixed by the model, is a constant of the expression, so that no ids are moved.
    """
    spelling = {r["id"]: r["bytes"] for r in pieces.select("id", "bytes").collect()}
    table = F.split(F.lit(",".join(spelling.get(i, "") for i in range(max(spelling) + 1))), ",")
    parts = F.transform(F.col(ids) if isinstance(ids, str) else ids, lambda i: F.get(table, i))
    # The mark before the first word stands for no space of the text.
    return let(F.decode(F.unhex(F.array_join(parts, "")), "UTF-8"), lambda text: text.substr(F.lit(2), F.length(text)))


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded``, which has ``doc_id`` and ``ids``, with the ``text`` that the ids spell."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded.select("doc_id", "ids", decoded(piece_table(encoded.sparkSession, model_file)).alias("text"))
