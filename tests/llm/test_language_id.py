"""Language identification: sums over segmentations against recursion, learning on invented texts."""

import base64
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditcast.llm.language_id import UNKNOWN, learn_languages, tell_languages
from creditcast.llm.word_arrays import word_stretches
from creditcast.llm.word_pieces import Vocabulary, segmentations

PIECES = [b" ", b"a", b"ab", b"abab", b" a", b"ba", b"b", "é".encode(), b" ab", b"zz", b"bab"]


def summed(text, chance):
    """Sum over all ways to cut ``text`` of the product of the pieces' chances."""
    ways = [1.0] + [0.0] * len(text)
    for end in range(1, len(text) + 1):
        ways[end] = sum(ways[start] * chance.get(text[start:end], 0.0) for start in range(end))
    return ways[-1]


def test_forward_sums_over_all_segmentations():
    import pyarrow as pa

    vocabulary = Vocabulary(PIECES)
    chances = np.random.default_rng(2).uniform(0.001, 0.1, (len(vocabulary.pieces), 2))
    words = ["a", "abab", "ababababab", "été", "x", "zzz", "ab" * 200]
    (part,) = word_stretches(pa.array([" ".join(words)]))
    graph = segmentations(vocabulary, part.data, part.starts, part.ends)
    logs = graph.forward(chances[graph.pieces])[1]
    for column in range(2):
        chance = {piece: chances[i, column] for i, piece in enumerate(vocabulary.pieces)}
        for word, log in zip(words[:-1], logs[:, column]):
            assert log == pytest.approx(math.log(summed(b" " + word.encode(), chance)))
    assert np.isfinite(logs).all() and (logs[-1] < -300).all()


def test_expected_piece_counts_cover_each_word():
    import pyarrow as pa

    vocabulary = Vocabulary(PIECES)
    chances = np.random.default_rng(3).uniform(0.01, 0.1, len(vocabulary.pieces))
    (part,) = word_stretches(pa.array(["ababab été zzzz"]))
    graph = segmentations(vocabulary, part.data, part.starts, part.ends)
    length = np.array([len(p) for p in vocabulary.pieces])[graph.pieces]
    covered = np.bincount(graph.word_of_edge, graph.piece_counts(chances[graph.pieces]) * length)
    assert covered == pytest.approx(graph.lengths)


@pytest.fixture(scope="module")
def vocabulary_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("pieces") / "ranks"
    pieces = [b" ka", b"ka", b"ri", b"to", b"sch", b"en", b" er", b"ung", b"lo"]
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    return str(path)


def invented(draw, language):
    syllables = {"aa": ["ka", "ri", "to", "lo"], "bb": ["sch", "en", "er", "ung"]}[language]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(3, 30)))


def test_held_out_texts_and_odd_rows(spark, vocabulary_path):
    draw = random.Random(4)
    rows = [(i, invented(draw, lang), lang) for i, lang in enumerate(["aa", "bb", "bb"] * 60)]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "kari", None)], "doc_id long, text string, lang string")
    model = learn_languages(labelled, vocabulary_path, rounds=3)
    assert model.languages == ["aa", "bb"]

    fresh = [(i, invented(draw, lang), lang, 5) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, UNKNOWN, 1), (101, "", UNKNOWN, 1), (102, "12 -- 7", UNKNOWN, 1), (None, "kari " * 50_000, "aa", 1)]
    odd += [(103, "schen" * 3_000, "bb", 1), (103, "schen" * 3_000, "bb", 1)]
    told = tell_languages(spark.createDataFrame(fresh + odd, "doc_id long, text string, truth string, score int"), model)
    got = told.select("truth", "lang_pred", "score").collect()
    assert len(got) == len(fresh + odd) and all(0 <= r["score"] <= 1 for r in got)
    assert [r for r in got if r["truth"] != r["lang_pred"]] == []


def test_nothing_to_learn_from(spark, vocabulary_path):
    nothing = spark.createDataFrame([], "text string, lang string")
    model = learn_languages(nothing, vocabulary_path)
    told = tell_languages(spark.createDataFrame([("kari",)], "text string"), model)
    assert told.select("lang_pred", "score").collect() == [(UNKNOWN, 0.0)]
    assert tell_languages(nothing, model).where(F.col("score") > 0).count() == 0
