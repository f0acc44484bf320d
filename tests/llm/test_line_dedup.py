"""Tests for deduplicating lines that meet the minimum length and document frequency."""

from __future__ import annotations

from covisit.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, uses_python_udf, tally

FOOTER = "é🙂 this footer has forty code points too"


def run_line_dedup(spark, rows):
    result = drop_repeated_lines(documents(spark, rows))
    assert not uses_python_udf(result)
    return tally(result)


def expected_unchanged_rows(rows):
    return [(doc_id, text, (text or "").count("\n") + 1, 0) for doc_id, text in rows]


def test_keeps_repeated_line_only_in_document_with_largest_id(spark):
    assert len(FOOTER) == 40
    rows = [
        (1, f"first\n{FOOTER}\nlast\n"),
        (2, f" \t{FOOTER.replace('footer', 'FOOTER')}\r\n\n{FOOTER}"),
        (3, FOOTER),
        (3, FOOTER),
        (None, f"no id\n{FOOTER}"),
    ]
    unchanged = [
        (9, f"{FOOTER}\n{FOOTER}"),
        (4, FOOTER.replace("é", "É")),
        (5, f"{FOOTER}\N{NO-BREAK SPACE}"),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (1, "first\nlast\n", 4, 1),
        (2, "", 3, 2),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (None, "no id", 2, 1),
    ]
    assert run_line_dedup(spark, rows + unchanged) == tally(
        expected + expected_unchanged_rows(unchanged)
    )


def test_keeps_lines_below_min_length_or_document_frequency(spark):
    rows = [(n % 4, f"{FOOTER}\n{FOOTER}\n{n}") for n in range(12)] + [
        (n, f" {FOOTER[1:]} ") for n in range(20, 30)
    ]
    assert run_line_dedup(spark, rows) == tally(expected_unchanged_rows(rows))


def test_deduplicates_line_shared_by_all_documents(spark, tiny_limits):
    rows = [(n, f"{n}\n{FOOTER}") for n in range(500)]
    assert run_line_dedup(spark, rows) == tally(
        [(n, str(n), 2, 1) for n in range(499)] + expected_unchanged_rows(rows[-1:])
    )
