"""Check license notice matching against brute-force edit distance, using synthetic misspellings."""

from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.licenses import NOTICES, Notice, find_notices
from orderloom.llm.statements import BASE_LICENSE_NOTICES
from tests.helpers import assert_rows_equal, dicts, run_sql
from tests.llm.helpers import documents, words_of, write_table

EDGE_CASE_TEXTS = [
    None,
    "",
    "CC-BY cc by, CC\nBY",
    "occ by, cc bye, all rights reservedé",
    "é😀 ALL   rights; Reserved.",
    "the GNU Genral Public Licence",
    "all rights",
    "reserved",
    "x " * 1_000_000 + "general public license",
]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


def test_min_edit_distance_per_notice_matches_brute_force(spark):
    rng, texts = Random(0), []
    notices = [*NOTICES[4:10], Notice("tous droits réservés", "reserved", 2)]
    for _ in range(300):
        chars = list(rng.choice(notices).phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", " ", "😀"])
        texts.append(
            rng.choice(["", "a ", "see "]) + "".join(chars) + rng.choice(["", " 2"])
        )

    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b)]
        for notice in notices:
            candidates = [
                ngram
                for ngram in ngrams
                if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits
            ]
            edits = min(
                (edit_distance(ngram, notice.phrase) for ngram in candidates),
                default=99,
            )
            expected += [(doc_id, notice.phrase, edits)] * (edits <= notice.max_edits)
    result = find_notices(documents(spark, enumerate(texts)), notices)
    matches = result.select("doc_id", F.inline("notices"))
    assert {edits for *_, edits in expected} == {0, 1, 2, 3}
    assert_rows_equal(matches.groupBy("doc_id", "phrase").agg(F.min("edits")), expected)


def test_span_offsets_index_into_original_text(spark):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[4]),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    rows = dicts(find_notices(documents(spark, texts).coalesce(1)))
    assert len(rows) == len(texts)
    matches_by_doc = {}
    for row in rows:
        text = dict(texts)[row["doc_id"]]
        assert all(text[n["start"] : n["end"]] == n["text"] for n in row["notices"])
        matches_by_doc[row["doc_id"]] = [
            (n["word"], n["text"], n["edits"]) for n in row["notices"]
        ]
    assert {
        doc_id: matches for doc_id, matches in matches_by_doc.items() if matches
    } == {
        2: [(0, "CC-BY", 0), (2, "cc by", 0), (4, "CC\nBY", 0)],
        3: [(4, "all rights reservedé", 1)],
        4: [(1, "ALL   rights; Reserved", 0)],
        None: [(1, "ALL   rights; Reserved", 0)],
        5: [(2, "Genral Public Licence", 2)],
        8: [(1_000_000, "general public license", 0)],
    }


@pytest.mark.parametrize(
    "arguments", [("MIT license", "mit"), ("a  b", "x"), ("abc", "x", 1)]
)
def test_rejects_invalid_notice(arguments):
    with pytest.raises(ValueError):
        Notice(*arguments)


@pytest.mark.parametrize("texts", [None, EDGE_CASE_TEXTS[:-1], []])
def test_job_matches_reference_sql(spark, sample_tables, tmp_path, texts):
    input_dir = sample_tables if texts is None else str(tmp_path)
    if texts is not None:
        docs = documents(spark, enumerate(texts))
        write_table(tmp_path, "documents", docs.select("doc_id", "text"))
    columns, expected = run_sql(input_dir, BASE_LICENSE_NOTICES)
    result = jobs.license_notices(spark, input_dir)
    assert_rows_equal(result.select(columns), expected)
    for row in dicts(result):
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0.8 < row["score"] <= 1) if row["labels"] else row["score"] == 0
