"""Collocations: phrases whose words occur together far more often than apart.

A phrase can only be frequent if its words, word pairs and triples are.  So a
first pass over the texts sums hashed counts of words and pairs, and marks the
frequent ones in a bitmap of fixed size.  A second pass does so for triples of
frequent pairs.  A third pass counts the phrases that the bitmap lets through,
in a trie with hash containers; when it is full, whole subtrees leave as sorted
runs.  Spark merges the runs by their first word, and phrases are then compared
by joins.  A hash that two phrases share, or a crowded bitmap, only lets more
phrases into the last count, which is exact.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import stored
from faregrid.llm.phrase_trie import PhraseTrie

#: Bits of the map of frequent words, pairs and triples (16 MB), which is broadcast.
MAP_BITS = 1 << 27
#: Bits in each binary that Spark's bitmap functions build.
BUCKET_BITS = 32_768
#: Characters, in whole texts, whose words a task holds as arrays at a time.
SLICE_CHARS = 2_000_000
#: Phrases and different words that a task holds; it starts anew after a slice that goes beyond.
MAX_PHRASES = 300_000
MAX_WORDS = 100_000
#: Columns of hashed counts and of a run, and rows of a run that leave a task together.
TALLY = pa.schema([("key", pa.int64()), ("n", pa.int64())])
RUN = pa.schema([("lang", pa.string()), ("prefix", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
RUN_ROWS = 20_000
#: Parts that the phrases with the same first word are dealt into, as some words start very many.
PARTS = 16

# Pieces end at these characters; words are what spaces and tabs leave of a piece.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_MARKS = bytes.maketrans(_ENDS + b"\t", b"\n" * len(_ENDS) + b" ")
_NOTHING, _END = 0, 1


class Vocabulary(dict):
    """Numbers for words in order of their first use, and a hash of each that all workers share."""

    def __init__(self):
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.words: list[bytes] = []
        self.hashes = array("Q")
        self[b""], self[b"\n"]

    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def _slices(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, slice_chars: int) -> Iterator[tuple[str, np.ndarray]]:
    """Language and word numbers of a few whole texts at a time; ``_END`` stands between pieces.

    Only these few leave the Arrow batch, whose texts would take several times the memory as Python strings.
    """
    for batch in batches:
        langs, texts = batch.column("lang"), batch.column("text")
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype("int64")
        for lang in langs.unique().to_pylist():
            rows = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
            ends = np.flatnonzero(np.diff(sizes[rows].cumsum() // slice_chars)) + 1
            for some in np.split(rows, ends):
                marked = b"\n".join(t.as_buffer() for t in texts.take(pa.array(some)).cast(pa.binary()))
                marked = marked.lower().translate(_MARKS).replace(b"\n", b" \n ")
                # Most places repeat a word, so only different words become Python objects.
                words = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").values.dictionary_encode()
                different = words.dictionary.to_numpy(zero_copy_only=False)
                numbers = np.fromiter(map(vocabulary.__getitem__, different), "int64")[words.indices.to_numpy()]
                yield lang, numbers[numbers != _NOTHING]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their two parts."""
    # Odd factors keep the order of the parts, and phrases apart from words.
    both = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ (both >> np.uint64(32))


def _hashes(lang: str, numbers: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of the pairs that start at each place, and whether there is such a word and pair."""
    import xxhash

    own = np.array(vocabulary.hashes, "uint64")[numbers] + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    word = numbers != _END
    return own, _joined(own[:-1], own[1:]), word, word[:-1] & word[1:]


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(MAP_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("uint8") & 1 == 1


def _marked(lang: str, numbers: np.ndarray, vocabulary: Vocabulary, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """At which places frequent words and pairs start, and triples of such pairs, with the triples' hashes."""
    words, pairs, is_word, is_pair = _hashes(lang, numbers, vocabulary)
    is_word &= _is_set(bits, words)
    is_pair &= _is_set(bits, pairs) & is_word[:-1] & is_word[1:]
    return is_word, is_pair, is_pair[:-1] & is_pair[1:], _joined(pairs[:-1], words[2:])


def _tally(hashes: np.ndarray) -> pa.RecordBatch:
    keys, n = np.unique(hashes, return_counts=True)
    return pa.record_batch([pa.array(keys.view("int64")), pa.array(n)], schema=TALLY)


def _frequent_map(
    texts: DataFrame, min_count: int, tally: Callable[[str, np.ndarray, Vocabulary], pa.RecordBatch], max_words: int, slice_chars: int
) -> np.ndarray:
    """A bitmap in which the hashes that ``tally`` counts ``min_count`` times over all slices are set."""

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        for lang, numbers in _slices(batches, vocabulary, slice_chars):
            yield tally(lang, numbers, vocabulary)
            if len(vocabulary) > max_words:
                vocabulary.restart()

    counted = texts.mapInArrow(tallies, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    place = F.pmod("key", F.lit(MAP_BITS)) + 1
    buckets = counted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(MAP_BITS // 8, "uint8")
    for row in buckets.toLocalIterator():
        at = (row.bucket - 1) * BUCKET_BITS // 8
        found[at : at + BUCKET_BITS // 8] = np.frombuffer(row.bits, "uint8")
    return found


def _phrases(numbers: np.ndarray, word: np.ndarray, pair: np.ndarray, triple: np.ndarray, longest: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Counts of the phrases of up to ``longest`` words of which all words, pairs and triples are marked frequent."""
    places = np.flatnonzero(word)
    found, which, counts = np.unique(numbers[places], return_inverse=True, return_counts=True)
    known = [(int(w),) for w in found]
    yield from zip(known, counts.tolist())
    for length in range(2, longest + 1):
        # Longer phrases extend shorter ones by the pair or triple at their end.
        marked, ends = (pair, places) if length == 2 else (triple, places + length - 3)
        longer = (ends < len(marked)) & marked[np.minimum(ends, len(marked) - 1)] if len(marked) else np.zeros(len(ends), bool)
        places, which = places[longer], which[longer]
        keys, which, counts = np.unique(which << 32 | numbers[places + length - 1], return_inverse=True, return_counts=True)
        known = [(*known[k >> 32], k & 0xFFFFFFFF) for k in keys.tolist()]
        yield from zip(known, counts.tolist())


def _run(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(RUN)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, RUN)], schema=RUN)


def phrase_counts(
    documents: DataFrame, min_count: int = 100, longest: int = 5,
    max_phrases: int = MAX_PHRASES, max_words: int = MAX_WORDS, slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """``lang, phrase, n`` for all phrases of 1 to ``longest`` words that occur at least ``min_count`` times in a language.

    A row with an empty phrase has the number of all words of the language.
    The last three arguments bound what a task holds, not what is counted.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    share = documents.sparkSession.sparkContext.broadcast

    def words_and_pairs(lang: str, numbers: np.ndarray, vocabulary: Vocabulary) -> pa.RecordBatch:
        words, pairs, is_word, is_pair = _hashes(lang, numbers, vocabulary)
        return _tally(np.concatenate([words[is_word], pairs[is_pair]]))

    def triples(lang: str, numbers: np.ndarray, vocabulary: Vocabulary) -> pa.RecordBatch:
        _, _, is_triple, hashes = _marked(lang, numbers, vocabulary, short.value)
        return _tally(hashes[is_triple])

    frequent = _frequent_map(texts, min_count, words_and_pairs, max_words, slice_chars)
    short = bits = share(frequent)
    if longest > 2:
        bits = share(frequent | _frequent_map(texts, min_count, triples, max_words, slice_chars))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most words are rare, so those in the tries have numbers of their own.
        vocabulary, known, totals = Vocabulary(), Vocabulary(), Counter()
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)

        def spilled(keep: int) -> Iterator[pa.RecordBatch]:
            rows: list[tuple] = []
            for lang, trie in tries.items():
                for first, phrases in trie.spill(keep):
                    prefix = known.words[first].decode()
                    rows += sorted((lang, prefix, b" ".join([known.words[w] for w in p]).decode(), n) for p, n in phrases.items())
                    if len(rows) >= RUN_ROWS:
                        yield _run(rows)
                        rows.clear()
            yield _run(rows)

        for lang, numbers in _slices(batches, vocabulary, slice_chars):
            totals[lang] += int((numbers != _END).sum())
            is_word, is_pair, is_triple, hashes = _marked(lang, numbers, vocabulary, bits.value)
            is_triple &= _is_set(bits.value, hashes)
            found, which = np.unique(numbers[is_word], return_inverse=True)
            numbers[is_word] = np.array([known[vocabulary.words[w]] for w in found], "int64")[which]
            trie = tries[lang]
            for phrase, n in _phrases(numbers, is_word, is_pair, is_triple, longest):
                trie.add(phrase, n)
            if len(vocabulary) > max_words:
                vocabulary.restart()
            if len(known) > max_words:  # numbers start anew, so no phrase may stay
                yield from spilled(0)
                known.restart()
            elif sum(map(len, tries.values())) > max_phrases:
                yield from spilled(max_phrases // 2 // len(tries))
        yield from spilled(0)
        yield _run([(lang, "", "", n) for lang, n in totals.items()])

    counted = texts.mapInArrow(runs, "lang string, prefix string, phrase string, n long")
    keys = ["lang", "prefix", "part"]
    merged = counted.withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS))).repartition(*keys)
    merged = merged.groupBy(*keys, "phrase").agg(F.sum("n").alias("n"))
    return merged.filter((F.col("n") >= min_count) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def mine_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, covered: int = 100, **limits: int) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are divided by spaces and tabs, with A-Z in lower case; no phrase
    reaches over the marks ``. , ; : ! ?`` or a line end.  A phrase of 2 to
    ``longest`` words that occurs ``a`` times, at least ``min_count``, is cut
    after one of its words.  With ``l`` and ``r`` occurrences of both parts
    among ``n`` words, its score is ``1000 * a * n / (l * r)``, rounded down;
    the cut with the lowest score counts, the first one of several.  A phrase
    is left out if a longer one around it has ``covered`` percent of its
    occurrences.  Equal scores are ordered by ``a``, then by the phrase.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time, and columns other than ``lang`` and ``text`` are ignored.
    ``limits`` are the memory bounds of :func:`phrase_counts`.
    """
    counts = stored(phrase_counts(documents, min_count, longest, **limits), "phrases")
    totals = counts.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    known = counts.filter("phrase != ''")
    several = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).filter("size > 1")

    text = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    size = F.col("size")
    # Any longer phrase around this one is at most as frequent as one that is a single word longer.
    inner = several.filter("size > 2").select("lang", "n", F.explode(F.array(text(1, size - 1), text(2, size - 1))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = several.join(around, ["lang", "phrase"], "left").filter(F.coalesce(F.col("around") * 100 < F.col("n") * covered, F.lit(True)))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", text(1, F.col("k")).alias("left"), text(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "total")}
    cuts = cuts.withColumn("above", F.lit(1000) * exact["a"] * exact["total"]).withColumn("below", exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
