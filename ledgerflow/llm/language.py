"""Language identification by cross-parsing.

A suffix automaton of sample text is built per language.  A text is cut into
the fewest phrases that occur in the sample, by always taking the longest match;
the language that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import extended, text_blocks

UNDETERMINED = "und"
#: Characters parsed in one go; a phrase ends where such a stretch ends.
STRETCH = 256
#: Bytes of text parsed at a time; a task needs about 25 times as much memory.
BLOCK_BYTES = 1 << 20


@dataclass
class LanguageModel:
    """Transition tables of the automata, as one array.

    ``classes`` maps a code point to a character class (0: no letter).  Entry
    ``state + class`` of ``moves`` holds twice the next state, plus 1 where the
    match ends and a new phrase begins.  A letter that the sample lacks begins a phrase, which
    the next match continues.  States count in steps of the alphabet size.
    """

    languages: list[str]
    roots: np.ndarray
    moves: np.ndarray
    classes: np.ndarray


def _suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions per state of the smallest automaton of all substrings; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


def _letter_classes(samples: dict[str, str], max_letters: int) -> tuple[np.ndarray, int]:
    """Character classes: 0 for non-letters, one per frequent letter, one for all others."""
    found = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    size = min(len(found), max_letters) + 2
    classes = np.fromiter((size - 1 if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint8, 0x110000)
    for k, (letter, _) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:max_letters], 1):
        classes[ord(letter)] = k
        if len(letter.upper()) == 1:
            classes[ord(letter.upper())] = k
    return classes, size


def _encode(text: str, classes: np.ndarray) -> np.ndarray:
    """Character classes of a text, with runs of non-letters as a single 0."""
    codes = classes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return codes[(codes != 0) | np.append(True, codes[:-1] != 0)] if len(codes) else codes


def build_model(samples: dict[str, str], max_letters: int = 120) -> LanguageModel:
    """Build the automata of sample texts keyed by language."""
    classes, size = _letter_classes(samples, max_letters)
    languages, tables, roots, base = sorted(samples), [], [], 0
    for language in languages:
        moves = _suffix_automaton(_encode(samples[language], classes))
        # A character without a match ends the phrase and starts the next one at the root.
        restart = np.full(size, 2 * base + 1, np.int32)
        for c, to in moves[0].items():
            restart[c] = 2 * (base + to * size) + 1
        table = np.tile(restart, (len(moves), 1))
        for state, edges in enumerate(moves):
            for c, to in edges.items():
                table[state, c] = 2 * (base + to * size)
        roots.append(base)
        tables.append(table.ravel())
        base += table.size
    return LanguageModel(languages, np.array(roots, np.int32), np.concatenate(tables), classes)


def labelled_samples(labelled: DataFrame, texts_per_language: int = 60,
                     chars_per_text: int = 600) -> dict[str, str]:
    """Bounded sample of ``labelled`` (doc_id, text, lang): per language, the excerpts of
    ``texts_per_language`` documents picked by a hash of doc_id."""
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "excerpt")
    rows = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", "lang", F.substring("text", 1, chars_per_text).alias("excerpt"))
            .withColumn("n", F.row_number().over(pick)).where(F.col("n") <= texts_per_language).collect())
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        samples[row.lang] = samples.get(row.lang, "") + row.excerpt + "\n"
    return samples


def phrase_counts(texts: list[bytes], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text (UTF-8) needs per language, and its number of letters."""
    raw = np.frombuffer("\n".join(t.decode("utf-8", "replace") for t in texts).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter((len(t.decode("utf-8", "replace")) + 1 for t in texts), np.int64, len(texts))
    codes = model.classes[raw]
    ends = np.cumsum(sizes)
    letters = np.diff(np.append(0, np.cumsum(codes != 0)[np.minimum(ends, len(codes)) - 1])) if len(codes) else 0 * sizes
    keep = (codes != 0) | np.append(True, codes[:-1] != 0) if len(codes) else np.empty(0, bool)
    ends = np.append(0, np.cumsum(keep))[np.minimum(ends, len(codes))]
    begins, codes = np.append(0, ends[:-1]), codes[keep].astype(np.int32)
    # Cut every text into stretches and advance all stretches by one character at a time.
    pieces = -(-(ends - begins) // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    start = begins[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    length = np.minimum(ends[owner] - start, STRETCH)
    order = np.argsort(-length, kind="stable")
    owner, start, length = owner[order], start[order], length[order]
    phrases = np.ones((len(model.languages), len(owner)), np.int32)
    state = np.repeat(model.roots[:, None], len(owner), 1)
    for t in range(length[0] if len(length) else 0):
        n = np.searchsorted(-length, -t)  # stretches longer than t
        move = model.moves[state[:, :n] + codes[start[:n] + t]]
        phrases[:, :n] += move & (t > 0)
        state[:, :n] = move >> 1
    counts = np.stack([np.bincount(owner, p, len(texts)) for p in phrases]) if len(texts) else phrases
    return counts, letters


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, max_bytes=BLOCK_BYTES):
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if model:
            counts, letters = phrase_counts(texts, model)
            best = counts.argmin(0)
            weight = (counts.min(0) / np.maximum(counts, 1)) ** 8
            known = letters > 0
            names[known] = np.array(model.languages, object)[best[known]]
            scores[known] = 1 / weight.sum(0)[known]
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
            names=[*rows.schema.names, "lang_pred", "score"])


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (any columns, with ``text``).

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    when there is no model.  ``score`` is 1 for a clear win and 1 / languages for a
    tie, which the first language by name wins.  Existing columns of the two names
    are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = kept.sparkSession.sparkContext.broadcast(model)

    return kept.mapInArrow(lambda batches: _predict(batches, shared.value), extended(kept, "lang_pred string, score double"))


def train_language_model(labelled: DataFrame, **bounds: int) -> LanguageModel | None:
    """Model of the languages in ``labelled`` (doc_id, text, lang); None if it has no labelled text.

    ``bounds`` are those of :func:`labelled_samples`.
    """
    samples = labelled_samples(labelled, **bounds)
    return build_model(samples) if samples else None
