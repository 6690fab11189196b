"""A quality classifier that also weighs where a document comes from.

A logistic regression on character and word statistics, fitted on all labelled
documents, gives each document's own evidence. Hosts and the paths under them add
theirs by hierarchical empirical Bayes: a host's share of good documents shrinks
towards the share of all, a path's towards its host's, the more the fewer
documents they have. How strongly follows from how much the shares differ.

Two such models judge each document, one for quality and one for civility, which
toxic documents lack; either can reject it. Toxic texts differ from others by
few of their words, so the evidence includes the words that labelled toxic texts
hold clearly more often than the others do.

Defined cases: a null text counts as empty; null hosts and paths are a site of
their own; labels that are null or name no document are ignored, and of several
for one document the worst counts; without labels of both classes a model
rejects nothing; an empty table gives no rows; repeated rows are judged alike; further
columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, settle, text_id
from .workers import in_small_batches, map_batches

# Sites are sent to every task up to this many, and joined by a shuffle beyond.
BROADCAST_SITES = 50_000
# Likewise the labels of toxic and civil texts.
BROADCAST_LABELS = 1_000_000
REJECTED_BELOW = 0.5
# Least likelihood ratio of a word that tells toxic texts from others, and the most such words.
TELLING = 15
TELLING_WORDS = 20_000
COUNTED_WORDS = 300_000
WORD = re.compile(r"[^\W\d_]+")
_MARKS = np.array([i for i in range(33, 127) if not chr(i).isalnum()])


def features(text: str) -> list[float]:
    """Shares of upper case, digits, white space, each mark and other bytes; length; repetition; word length."""
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(1, len(data))
    counts, words = np.bincount(data, minlength=256), text.split()
    shares = [counts[65:91].sum(), counts[48:58].sum(), counts[9:33].sum(), counts[128:].sum(), *counts[_MARKS]]
    number = max(1, len(words))
    return [*(np.sqrt(np.array(shares) / size)).tolist(), float(np.log1p(len(data))), len(set(words)) / number,
            float(np.log1p(len(set(words)))), size / number if number < size else 1.0]


def _word_counts(batches):
    """How many toxic and how many civil texts hold each word, summed up per task as far as memory allows."""
    counts: Counter[tuple[str, bool]] = Counter()

    def rows():
        words, toxic = zip(*counts) if counts else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.bool_()),
                                           pa.array(counts.values(), pa.int64())], ["word", "toxic", "n"])

    for batch in batches:
        for part in in_small_batches(batch, "text"):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                counts.update({(word, toxic) for word in WORD.findall(text.lower())})
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
    yield rows()


def toxic_words(docs: DataFrame, labels: DataFrame) -> dict[str, tuple[float, float]]:
    """Words that toxic texts hold clearly more often than civil ones: the root of
    each one's likelihood ratio, and its log-odds. Equal texts count once."""
    truth = labels.where("civil IS NOT NULL").groupBy("doc_id").agg((F.min("civil") < 1).alias("toxic"))
    truth = settle(docs.select("doc_id", text_id(F.col("text")).alias("text_id")).join(truth, "doc_id").groupBy("text_id")
                   .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"), "toxic_labels")
    texts = {r["toxic"]: r["count"] for r in truth.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return {}
    truth = F.broadcast(truth) if sum(texts.values()) <= BROADCAST_LABELS else truth
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(truth, "doc_id").select("text", "toxic")
    held = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("n"))), F.lit(0)).cast("double")
    counts = (map_batches(labelled, _word_counts, "word string, toxic boolean, n long").groupBy("word")
              .agg(held(True).alias("t"), held(False).alias("c")))
    share = texts[True] / sum(texts.values())
    surprise = lambda n, part: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("t") + F.col("c")) * part))).otherwise(0.0)
    odds = F.log((F.col("t") + 0.5) / (texts[True] + 1)) - F.log((F.col("c") + 0.5) / (texts[False] + 1))
    telling = (counts.where(F.col("t") > (F.col("t") + F.col("c")) * share)
               .select("word", (2 * (surprise("t", share) + surprise("c", 1 - share))).alias("ratio"), odds.alias("odds"))
               .where(F.col("ratio") >= TELLING).orderBy(F.desc("ratio"), "word").limit(TELLING_WORDS))
    return {r["word"]: (r["ratio"] ** 0.5, r["odds"]) for r in telling.collect()}


def toxic_evidence(text: str, words: dict[str, tuple[float, float]]) -> list[float]:
    """The strongest toxic word, and the log-odds of all."""
    found = [words[word] for word in set(WORD.findall(text.lower())) if word in words] if words else []
    return [max((strength for strength, _ in found), default=0.0), sum(odds for _, odds in found)]


def with_features(rows: DataFrame, words: dict[str, tuple[float, float]], keep_text: bool = False) -> DataFrame:
    """The rows with _features, in place of their text unless it is kept."""
    def add(batches):
        for batch in batches:
            for part in in_small_batches(batch, "text"):
                texts = (text or "" for text in part.column("text").to_pylist())
                found = pa.array([features(text) + toxic_evidence(text, words) for text in texts], pa.list_(pa.float64()))
                yield (part if keep_text else part.drop_columns(["text"])).append_column("_features", found)

    returned = rows if keep_text else rows.drop("text")
    return map_batches(rows, add, f"{returned._jdf.schema().toDDL()}, _features array<double>")


def _shrunk(sites: DataFrame, prior: str) -> DataFrame:
    """Adds rate: the site's share of good documents (good of n), shrunk towards ``prior``."""
    away = F.col("good") / F.col("n") - F.col(prior)
    chance = F.col(prior) * (1 - F.col(prior))
    spread = sites.agg(F.sum(F.col("n") * away * away).alias("seen"), F.sum(chance).alias("by_chance"),
                       F.sum(F.col("n") * chance).alias("most"), F.sum("n").alias("n")).first()
    real = max((spread["seen"] or 0) - (spread["by_chance"] or 0), 1e-6 * (spread["n"] or 1))
    weight = max(1.0, (spread["most"] or 0) / real)
    return sites.withColumn("rate", (F.col("good") + weight * F.col(prior)) / (F.col("n") + weight))


class SiteModel:
    """The fitted regression and what each site adds to a document's log-odds."""

    def __init__(self, known: DataFrame, labels: DataFrame, label: str):
        """``known`` has doc_id, host, path and _features of all documents, written
        down; ``label`` is the column of labels to learn, 1 for good documents."""
        self.label = label
        truth = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
        learned = settle(known.join(truth, "doc_id").select("label", "_features"), "labelled")
        self.regression = None
        if learned.select("label").distinct().count() == 2:
            self.regression = LogisticRegression(maxIter=60, regParam=1e-4, featuresCol="_vector").fit(
                learned.withColumn("_vector", array_to_vector("_features")))
            self.sites = self._sites(known)
            self.few_sites = self.sites.count() <= BROADCAST_SITES

    def _own(self, rows: DataFrame) -> DataFrame:
        judged = self.regression.transform(rows.withColumn("_vector", array_to_vector("_features")))
        own = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), vector_to_array("probability")[1]))
        return judged.withColumn("_own", own).drop("_vector", "rawPrediction", "probability", "prediction")

    def _sites(self, known: DataFrame) -> DataFrame:
        paths = settle(self._own(known).groupBy("host", "path").agg(F.sum("_own").alias("good"), F.count("*").alias("n")), "paths")
        overall = paths.agg(F.sum("good") / F.sum("n")).first()[0]
        hosts = _shrunk(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
                        .withColumn("overall", F.lit(overall)), "overall").select("host", F.col("rate").alias("host_rate"))
        rated = _shrunk(settle(paths.join(hosts, "host"), "hosts"), "host_rate")
        odds = lambda p: F.log(p / (1 - p))
        return settle(rated.select(F.col("host").alias("_host"), F.col("path").alias("_path"),
                                   (odds(F.col("rate")) - odds(F.lit(overall))).alias("_site")), "sites")

    def judge(self, rows: DataFrame, host: str, path: str) -> DataFrame:
        """Adds a column named after the label, the probability of a good document."""
        if self.regression is None:
            return rows.withColumn(self.label, F.lit(1.0))
        sites = F.broadcast(self.sites) if self.few_sites else self.sites
        site = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
        judged = self._own(rows).join(sites, (site(host) == F.col("_host")) & (site(path) == F.col("_path")), "left")
        odds = F.log(F.col("_own") / (1 - F.col("_own"))) + F.coalesce("_site", F.lit(0.0))
        return judged.withColumn(self.label, 1 / (1 + F.exp(-odds))).drop("_own", "_host", "_path", "_site")


class Judge:
    """Both models, fitted on the labelled ones of ``docs``."""

    def __init__(self, docs: DataFrame, labels: DataFrame, host: str, path: str):
        toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None).cast("int")
        labels = labels.select("doc_id", "quality", (1 - toxic).alias("civil"))
        self.words = toxic_words(docs, labels)
        site = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
        rows = docs.select("doc_id", site(host).alias("host"), site(path).alias("path"), "text")
        #: doc_id, host, path and _features of every document, written down.
        self.known = settle(with_features(rows, self.words), "features")
        self.models = [SiteModel(self.known, labels, label) for label in ("quality", "civil")]

    def judge(self, rows: DataFrame) -> DataFrame:
        """Replaces _features by quality, civil (both probabilities) and kept; needs host and path."""
        for model in self.models:
            rows = model.judge(rows, "host", "path")
        return rows.drop("_features").withColumn("kept", F.least("quality", "civil") >= REJECTED_BELOW)


def keep_good(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    judge = Judge(docs, labels, host, path)
    # Numbered names can't clash with those that judging adds; each text goes to the workers once.
    held = {name: "text" if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)}
    rows = docs.select(*[F.col(name).alias(own) for name, own in held.items()], F.col(host).alias("host"), F.col(path).alias("path"))
    judged = judge.judge(with_features(rows, judge.words, keep_text=True))
    return judged.where("kept").select(*[F.col(own).alias(name) for name, own in held.items()])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality and civility of every document and whether it is kept."""
    judge = Judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "source", "lang")
    return judge.judge(judge.known).select("doc_id", "host", "path", "quality", "civil", "kept")
