import re

from pyspark.sql import functions as F

from mealstats.llm.licenses import STATEMENTS, scan_licenses, words_of
from tests.llm.rows import documents, odd_texts


def _statements(text):
    """Brute force: every place where a statement's words stand one after the other."""
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), sorted(
        (t.label, i) for t in STATEMENTS for i in range(len(words))
        if words[i : i + len(t.text.split())] == t.text.split()
    )


def test_statements_match_brute_force(spark):
    texts = odd_texts() + [
        (10, "Released under the MIT License. The mit-license, MIT\nLICENSE; mit éLicense MIT"),
        (11, "CC BY-NC 4.0 cc by cc by CC  BY apache license apache"),
        (12, "GNU General Public License, version 3. GNU General Public Licence"),
        (13, "gnu gnu general public license license"),
    ]
    docs = documents(spark, texts).withColumn("n_words", F.lit("x")).withColumn("matches", F.lit(1))
    got = sorted(
        (r.n_words, sorted((m.label, m.start) for m in r.matches if m.statement))
        for r in scan_licenses(docs).collect()
    )
    assert got == sorted(_statements(t) for _, t in texts)


def test_wordings_need_their_key_phrases(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files")
    texts = [(1, "Intro. " + mit), (2, mit.replace("obtaining a copy", "getting one")),
             (3, mit.replace("free of charge", "at no cost")), (4, "All rights reserved.")]
    got = {r.doc_id: {m.label: m.share for m in r.matches} for r in scan_licenses(documents(spark, texts)).collect()}
    assert got[1] == {"mit-text": 1.0}
    assert got[3] == {}
    assert got[4] == {"all-rights-reserved": 1.0}


def test_wordings_survive_inserted_and_missing_words(spark):
    apache = ("Licensed under the Apache License, Version 2.0 (the License); you may not use this {}file except in "
              "compliance with {}License.")
    texts = [(1, apache.format("", "the ")), (2, apache.format("source ", "the ")), (3, apache.format("one source ", "the ").replace("you may", "you")),
             (4, apache.format("", "the ") * 2), (5, apache.format("", "").replace("except in", "unless in"))]
    got = {r.doc_id: sorted((m.start, m.share) for m in r.matches if m.label == "apache-text")
           for r in scan_licenses(documents(spark, texts)).collect()}
    assert got[1] == [(0, 1.0)] and len(got[2]) == len(got[3]) == 1 and got[5] == []
    assert [share for _, share in got[4]] == [1.0, 1.0]


def test_words_keep_letters_outside_ascii():
    assert words_of("ÀB-c1_é".encode()) == ["Àb".encode(), b"c1", "é".encode()]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
