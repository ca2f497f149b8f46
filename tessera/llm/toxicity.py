"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

Features are rates over the whole text, so long and short texts compare: how many words are insults,
threats or profanity, how many of these stand near a second-person word, capitals, punctuation, and
disguised spellings (symbols or digits inside words, stretched letters).

No fixed word list covers every language and fashion, so a second lexicon is learned: words and word
beginnings that labelled toxic texts have far more often than others, each with its log odds. The trees
learn from rows whose lexicon was counted without the row's own fold, so they see how much the learned
words are worth on texts that did not contribute them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.selection import listed_parts, select_documents
from tessera.llm.words import PUNCTUATION, lower, mix, span_ids, split_words, text_slices
from tessera.session import discard, scratch_path
from tessera.sources.tables import read_table

#: Labelled rows that trees and calibration are fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 50_000
#: Calibrated chance of a toxic text from which it counts as one.
THRESHOLD = 0.3
#: Entries of the learned lexicon at most, the fewest toxic texts that an entry needs, and its least log odds.
LEARNED_TERMS, LEARNED_TEXTS, LEARNED_ODDS = 20_000, 3, 1.5
_FOLDS, _BEGINNING = 5, 5

#: Insults and contempt, in English, German, French and Spanish.
INSULTS = """
idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool fools loser losers clown clowns
scum trash garbage filth pathetic worthless disgusting useless ugly retard retarded jerk creep coward liar
pig swine vermin parasite freak psycho braindead brainless disgrace degenerate hypocrite
dumm dummkopf idiotin trottel depp vollidiot versager abschaum widerlich wertlos dreckig hässlich schwein
imbécile débile crétin abruti minable dégoûtant ordure racaille inutile salaud connard conne
idiota imbécil estúpido estúpida tonto tonta basura escoria patético patética asqueroso inútil cerdo perdedor payaso
""".split()
#: Profanity.
PROFANITY = """
damn crap shit shitty bullshit fuck fucking fucked fucker motherfucker bitch bastard asshole ass dick cunt whore slut
scheiße scheiss arschloch hure fotze wichser merde putain pute enculé mierda puta puto cabrón joder coño pendejo
""".split()
#: Threats and hate.
THREATS = """
kill hate hang burn shoot stab murder destroy hurt beat töten sterben hasse tuer mourir déteste matar morir odio
""".split()
#: Second-person words.
YOU = """
you your yours yourself ya u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros
""".split()
#: Words on either side in which a second-person word counts as near.
_NEAR = 5

FEATURES = ("insults", "profanity", "threats", "aimed", "kinds", "capitals", "shouting", "exclamations", "punctuation",
            "disguised", "stretched", "log_words", "learned", "learned_most", "learned_kinds")


def _word_ids(words: list[str]) -> np.ndarray:
    return np.array(sorted(split_words(b, np.array([0, len(b)]), PUNCTUATION).ids[0]
                           for b in (np.frombuffer(w.encode(), np.uint8) for w in set(words))), dtype=np.uint64)


def _among(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known, ids)
    at[at == len(known)] = 0
    return known[at] == ids


_LEXICONS = {"insults": _word_ids(INSULTS), "profanity": _word_ids(PROFANITY), "threats": _word_ids(THREATS)}
_YOU = _word_ids(YOU)
_UPPER = np.zeros(256, dtype=bool)
_UPPER[0x41:0x5B] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[*b"0123456789@$!*#"]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True


def _near(flags: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a flagged word of the same document is at most ``_NEAR`` words away."""
    out = flags.copy()
    for step in range(1, _NEAR + 1):
        same = doc[step:] == doc[:-step]
        out[step:] |= flags[:-step] & same
        out[:-step] |= flags[step:] & same
    return out


def _terms(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the distinct words and word beginnings of each text, with the text's row."""
    data = lower(data)
    words = split_words(data, borders, PUNCTUATION)
    doc = np.repeat(np.arange(len(borders) - 1), np.diff(words.borders))
    long = words.ends - words.starts > _BEGINNING
    starts = words.starts[long]
    begin = mix(span_ids(data, starts, starts + _BEGINNING), np.zeros(len(starts), np.uint64))
    doc, ids = np.append(doc, doc[long]), np.append(words.ids, begin)
    order = np.lexsort((ids, doc))
    doc, ids = doc[order], ids[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (ids[1:] != ids[:-1])
    return doc[new], ids[new]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each fold and label that have a term."""
    for batch in batches:
        group = batch.column(2).to_numpy() * 2 + batch.column(3).to_numpy().astype(np.int64)
        for texts in text_slices(batch.column(1), 4 << 20):
            doc, ids = _terms(texts.data, texts.borders)
            group_of = group[texts.first_row + doc]
            order = np.lexsort((group_of, ids))
            ids, group_of = ids[order], group_of[order]
            head = np.ones(len(ids), dtype=bool)
            head[1:] = (ids[1:] != ids[:-1]) | (group_of[1:] != group_of[:-1])
            heads = np.flatnonzero(head)
            yield pa.RecordBatch.from_pydict({
                "term": ids[heads].view(np.int64), "group": group_of[heads], "n": np.diff(np.append(heads, len(ids)))})


class Lexicon:
    """Learned terms and their log odds: one row without each fold, and a last row from all folds."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, texts: np.ndarray):
        """``counts``: texts with the term by fold and label (terms x folds x 2); ``texts``: all texts likewise."""
        counts, texts = (np.concatenate([x.sum(-2, keepdims=True) - x, x.sum(-2, keepdims=True)], axis=-2) for x in (counts, texts))
        share = np.log((counts + 0.5) / (texts + 1))
        odds = np.where(counts[..., 1] >= LEARNED_TEXTS, share[..., 1] - share[..., 0], 0)
        order = np.argsort(terms)
        self.terms = terms[order]
        self.odds = np.where(odds >= LEARNED_ODDS, odds, 0)[order].T

    def features(self, data: np.ndarray, borders: np.ndarray, fold: np.ndarray) -> dict[str, np.ndarray]:
        n = len(borders) - 1
        doc, ids = _terms(data, borders)
        if not len(self.terms):
            return {f: np.zeros(n) for f in ("learned", "learned_most", "learned_kinds")}
        at = np.searchsorted(self.terms, ids)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == ids
        doc, at = doc[known], at[known]
        odds = self.odds[fold[doc], at]
        most = np.zeros(n)
        np.maximum.at(most, doc, odds)
        total = np.bincount(doc, weights=odds, minlength=n)
        return {"learned": total / np.log1p(np.maximum(borders[1:] - borders[:-1], 1)), "learned_most": most,
                "learned_kinds": np.bincount(doc[odds > 0], minlength=n).astype(float)}


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Count terms of labelled texts (``doc_id, text, fold, label``); at most ``LEARNED_TERMS`` reach the driver."""
    texts = np.zeros((_FOLDS, 2))
    for r in labelled.groupBy("fold", "label").count().collect():
        texts[r.fold, int(r.label)] = r["count"]
    groups = range(2 * _FOLDS)
    n = [F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)) for g in groups]
    toxic, total = (sum((F.col("n")[g] for g in groups[start::step]), F.lit(0)) for start, step in ((1, 2), (0, 1)))
    # One row for each term, so that terms are shuffled once.
    counts = labelled.mapInArrow(_count_terms, "term long, group long, n long").groupBy("term").agg(F.array(n).alias("n"))
    chosen = counts.select("term", "n", toxic.alias("toxic"), (toxic / total).alias("share")).filter(
        (F.col("toxic") >= LEARNED_TEXTS) & (F.col("share") > 2 * texts[:, 1].sum() / max(texts.sum(), 1)))
    rows = chosen.orderBy(F.desc(F.col("share") * F.log1p("toxic")), "term").limit(LEARNED_TERMS).collect()
    table = np.array([r.n for r in rows], dtype=float).reshape(len(rows), _FOLDS, 2)
    return Lexicon(np.array([r.term for r in rows], dtype=np.int64).view(np.uint64), table, texts)


def _features(data: np.ndarray, borders: np.ndarray) -> dict[str, np.ndarray]:
    n = len(borders) - 1
    words = split_words(lower(data), borders, PUNCTUATION)
    doc = np.repeat(np.arange(n), np.diff(words.borders))
    n_words = np.maximum(np.diff(words.borders), 1)
    n_bytes = np.maximum(np.diff(borders), 1)

    def rate(flags: np.ndarray) -> np.ndarray:
        return np.bincount(doc[flags], minlength=n) / n_words

    def byte_rate(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return (total[borders[1:]] - total[borders[:-1]]) / n_bytes

    found = {name: _among(words.ids, known) for name, known in _LEXICONS.items()}
    bad = np.logical_or.reduce(list(found.values()))
    uppers = np.append(0, np.cumsum(_UPPER[data]))
    length = words.ends - words.starts
    kinds = np.unique(np.stack([doc[bad].astype(np.uint64), words.ids[bad]]), axis=1)[0].astype(np.int64)
    letter, symbol = _LETTER[data], _SYMBOL[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:-1] = symbol[1:-1] & letter[:-2] & letter[2:]
    thrice = np.zeros(len(data), dtype=bool)
    thrice[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    return {
        **{name: rate(flags) for name, flags in found.items()}, "aimed": rate(bad & _near(_among(words.ids, _YOU), doc)),
        "kinds": np.bincount(kinds, minlength=n).astype(float), "capitals": byte_rate(_UPPER[data]),
        "shouting": rate((length >= 3) & (uppers[words.ends] - uppers[words.starts] == length)),
        "exclamations": byte_rate(data == 0x21), "punctuation": byte_rate(_MARK[data]), "disguised": byte_rate(inside),
        "stretched": byte_rate(thrice), "log_words": np.log1p(np.diff(words.borders)),
    }


def _feature_rows(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column(2).to_numpy()
            for texts in text_slices(batch.column(1)):
                fold = folds[texts.first_row : texts.first_row + len(texts)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(texts.first_row, len(texts)), **_features(texts.data, texts.borders),
                    **lexicon.features(texts.data, texts.borders, fold)})

    return rows


def toxicity_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and one column for each of ``FEATURES``; texts without words get zeros.

    A ``fold`` column keeps that fold's texts out of the learned lexicon.
    """
    fold = F.col("fold") if "fold" in docs.columns else F.lit(_FOLDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", fold.cast("long").alias("fold")).mapInArrow(
        _feature_rows(lexicon), "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """Calibrated toxicity of every whole text: ``doc_id, score`` (0 to 1), ``predicted`` (1 from ``THRESHOLD`` on).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null: unlabelled). ``learn`` tells by ``doc_id`` which labels may
    be used, all by default. The lexicon is learned from all of them. Trees learn from four fifths of at most
    ``TRAINING_ROWS`` labelled rows, the calibration from the rest. With labels of one kind only, every score is their value; without labels it is 0.

    Null and empty texts are scored like any text, from features of zero. Every row gets a score, also one with a null
    or repeated ``doc_id``; of repeated labels the highest counts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path, labelled_texts, usable = (scratch_path(spark, k) for k in ("toxicity", "labelled-texts", "labels"))
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if learn is not None:
        known = known.filter(learn)
    known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")).write.parquet(usable)
    known = spark.read.parquet(usable)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(_FOLDS)).alias("fold")

    def with_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
        return docs.join(labels, "doc_id").select("doc_id", "text", fold, "label")

    def all_texts() -> DataFrame:
        """Labelled texts, of which only those are shuffled that maps of ids leave in doubt."""
        parts = []
        for label in (0.0, 1.0):
            ids = known.filter(F.col("label") == label)
            listed, doubtful = listed_parts(docs, ids.select("doc_id"))
            parts += [listed.select("doc_id", "text", fold, F.lit(label).alias("label")), with_texts(doubtful, ids)]
        return reduce(DataFrame.unionAll, parts)

    # The training rows have a fixed bound, so they can go to every task.
    with_texts(docs, F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))).write.parquet(labelled_texts)
    texts = spark.read.parquet(labelled_texts)
    lexicon = learn_lexicon(texts if known.count() <= TRAINING_ROWS else all_texts())
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    assemble(toxicity_features(texts, lexicon)).select("doc_id", "features").join(
        texts.select("doc_id", "fold", "label").distinct(), "doc_id").repartition(4).write.parquet(path)
    labelled = spark.read.parquet(path)
    discard(spark, labelled_texts)
    rows = assemble(toxicity_features(docs, lexicon)).select("doc_id", "features")
    kinds = [r.label for r in labelled.filter("fold > 0").select("label").distinct().collect()]
    if len(kinds) < 2:
        score = F.lit(kinds[0] if kinds else 0.0)
        return rows.select("doc_id", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, maxBins=32, minInstancesPerNode=5, seed=1).fit(labelled.filter("fold > 0"))
    chance = vector_to_array("probability")[1]
    held = labelled.filter("fold = 0")
    calibration = IsotonicRegression(featuresCol="chance").fit(
        trees.transform(held if held.take(1) else labelled).select("label", chance.alias("chance")))
    scored = calibration.transform(trees.transform(rows).select("doc_id", chance.alias("chance")))
    # Calibration has steps; a thousandth of the trees' own chance keeps the order within a step.
    score = F.col("prediction") * 0.999 + F.col("chance") * 0.001
    return scored.select("doc_id", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`score_toxicity` predicts to be toxic; columns as they came. A null ``doc_id`` stays."""
    return select_documents(docs, score_toxicity(docs, labels).filter("predicted = 1"), keep=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
