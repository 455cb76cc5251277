"""Tell the language of texts by how likely each language makes their words.

Each language has a probability for every piece of a fixed vocabulary. A word's
probability in a language is the sum over all ways to cut the word into pieces,
so no single segmentation has to be right; a text's is the product over its
words. The probabilities are learned by expectation maximisation: each round
counts every piece as often as it is expected to be used under the last ones.

Learning takes about ``texts_per_language`` labelled texts of each language,
drawn by a hash of the text. The model has one number for each piece and
language, so it is small enough for every task.

Defined results: a missing text and one without any letter are ``und`` with
score 0; without labelled texts every text is ``und``; repeated rows are each
told by themselves; other columns pass through unless named like a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from creditcast.llm.storage import stored
from creditcast.llm.word_arrays import word_stretches
from creditcast.llm.word_pieces import SCALE_STEPS, Vocabulary, read_pieces, segmentations
from creditcast.llm.wording import words

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 4000
ROUNDS = 4
#: Added to each piece's count, so that pieces never seen in a language stay possible.
UNSEEN = 0.05
#: Scores of this many words are kept between batches of a task.
KNOWN_WORDS = 1 << 18


@dataclass
class LanguageModel:
    """``chances`` (piece, language) with the languages' names and shares among labelled texts."""

    vocabulary: Vocabulary
    languages: list[str]
    shares: np.ndarray
    chances: np.ndarray


def _sample(labelled: DataFrame, texts_per_language: int) -> tuple[DataFrame, list[str], np.ndarray]:
    """About as many texts of each language, the languages' names and shares."""
    counts = labelled.groupBy("lang").count().orderBy("lang").toArrow()
    names, sizes = counts["lang"].to_pylist(), counts["count"].to_pylist()
    rates = [(name, i, min(1.0, texts_per_language / size)) for i, (name, size) in enumerate(zip(names, sizes))]
    rate = labelled.sparkSession.createDataFrame(rates, "lang string, language int, rate double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("rate") * (1 << 20)
    return labelled.join(F.broadcast(rate), "lang").filter(drawn).select("language", "text"), names, np.array(sizes) / max(sum(sizes), 1)


def learn_languages(
    labelled: DataFrame, vocabulary_path: str, texts_per_language: int = TEXTS_PER_LANGUAGE, rounds: int = ROUNDS
) -> LanguageModel:
    """Learn piece probabilities from ``labelled`` (text, lang); rows that lack either teach nothing."""
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sample, names, shares = _sample(labelled, texts_per_language)
    vocabulary = Vocabulary(read_pieces(vocabulary_path))
    chances = np.full((len(vocabulary.pieces), len(names)), 1.0 / len(vocabulary.pieces))
    counted = sample.select("language", F.explode(words(F.col("text"))).alias("word")).groupBy("language", "word").count()
    # Longer runs without a blank are seldom words.
    counts = stored(counted.filter(F.octet_length("word") < SCALE_STEPS), "language_words")

    for _ in range(rounds if names else 0):
        def expected(batches: Iterator[pa.RecordBatch], chances=chances) -> Iterator[pa.RecordBatch]:
            total = np.zeros(chances.shape)
            for batch in batches:
                language, times = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                for part in word_stretches(batch.column(1)):
                    graph = segmentations(vocabulary, part.data, part.starts, part.ends)
                    row = graph.word_of_edge + part.rows.start
                    share = graph.piece_counts(chances[graph.pieces, language[row]])
                    np.add.at(total, (graph.pieces, language[row]), share * times[row])
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language), pa.array(total[piece, language])], names=["piece", "language", "n"]
            )

        found = counts.mapInArrow(expected, "piece long, language long, n double").groupBy("piece", "language").agg(F.sum("n")).toArrow()
        chances = np.full(chances.shape, UNSEEN)
        chances[found[0].to_numpy(), found[1].to_numpy()] += found[2].to_numpy()
        chances /= chances.sum(0)
    return LanguageModel(vocabulary, names, shares, chances)


class _WordScores:
    """Log probabilities of words in each language, kept from batch to batch."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.hashes, self.logs = np.empty(0, np.uint64), np.empty((0, len(self.model.languages)))

    def of(self, part) -> np.ndarray:
        """Row of ``logs`` for each word of a stretch."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        distinct, first = np.unique(part.hashes, return_index=True)
        new = first[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(new):
            graph = segmentations(self.model.vocabulary, part.data, part.starts[new], part.ends[new])
            hashes = np.concatenate([self.hashes, part.hashes[new]])
            order = np.argsort(hashes)
            self.hashes = hashes[order]
            self.logs = np.concatenate([self.logs, graph.forward(self.model.chances[graph.pieces])[1]])[order]
        return np.searchsorted(self.hashes, part.hashes)


def tell_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of each ``text``, and ``score``, its probability among those learned."""
    rows = documents.drop("lang_pred", "score")
    if not model.languages:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    at = rows.columns.index("text")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = _WordScores(model), pa.array(model.languages)
        for batch in batches:
            logs = np.zeros((batch.num_rows, len(model.languages)))
            for part in word_stretches(batch.column(at)):
                row = known.of(part)
                sums = np.zeros((len(row) + 1, logs.shape[1]))
                np.cumsum(known.logs[row], axis=0, out=sums[1:])
                logs[part.rows] = sums[part.first[1:]] - sums[part.first[:-1]]
            logs += np.log(model.shares)
            best = logs.argmax(1)
            score = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"]
            )

    told = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    speaks = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.mapInArrow(tell, told).withColumns(
        {
            "lang_pred": F.when(speaks, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(speaks, F.col("score")).otherwise(0.0),
        }
    )
