"""Phrase mining against counting every phrase in plain Python."""

import collections
import random
import re

import pytest

from creditcast.llm.phrases import collocations

SCHEMA = "text string, lang string, n int, word string, key int"


def made_up_rows():
    """Invented texts: frequent phrases, a passage many times in one text only, stops, copies, missing values."""
    draw = random.Random(11)
    vocabulary = ["der", "THE", "of", "été", "a-b", "x\x01", "𝒳", "new", "york", "city", "hall"]
    rows = [(None, "en"), ("", "en"), (" ,.\n", None), ("one", "zz"), (None, None)]
    for _ in range(120):
        words = draw.choices(vocabulary, k=draw.randrange(60))
        text = " ".join(w + draw.choice(["", "", "", ",", ".\n", "\t", " \x0b"]) for w in words)
        rows.append((f"{text} New York City hall opens", draw.choice(["en", "en", "de", None])))
    rows.append(("such a long lost passage. " * 40, "de"))
    return [(text, lang, 1, "w", 2) for text, lang in rows + rows[5:25]]


def expected(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 6):
                for i in range(len(words) - length + 1):
                    counts[lang][tuple(words[i : i + length])] += 1
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for phrase, a in phrases.items():
            for length in range(2, len(phrase)):
                for i in range(len(phrase) - length + 1):
                    longer[phrase[i : i + length]] = max(longer[phrase[i : i + length]], a)
        ranked = []
        for phrase, a in phrases.items():
            if longer[phrase] < a:
                cuts = [(1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top, share", [(12, 2000, 0.3), (12, 2000, 0.0), (30, 5, 1.0), (3, 50, 0.1)])
def test_phrases_equal_brute_force_whatever_the_sample(spark, least, top, share):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, collocations(documents, least, top, sample_share=share).collect())) == expected(rows, least, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
