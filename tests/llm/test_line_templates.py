"""Tests that line deduplication drops only lines matching recurring templates."""

import math
import random
import re
from collections import defaultdict

import pytest

from dewlake.llm import queries
from dewlake.llm.line_templates import TemplateTree, drop_recurring_lines
from tests.helpers import assert_same_rows, settings, values
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read,
    with_conflicting_columns,
)


def brute_force_remove_templates(texts, min_documents=5):
    """Remove recurring lines from each `(doc_id, text)` by comparing every line with all others in its leaf."""

    def mask_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        has_word = any(char.isalpha() for char in "".join(masked))
        return tuple(
            masked if has_word or masked.count("<*>") <= len(tokens) / 2 else tokens
        )

    def generalize(pattern):
        min_fixed = {3: 2, 4: 3}.get(
            len(pattern), max(math.ceil(len(pattern) * 3 / 5), 4)
        )
        token_counts = [
            sum(other[i] == token for other in leaves[len(pattern), pattern[:2]])
            for i, token in enumerate(pattern)
        ]
        min_count = min(sorted(token_counts, reverse=True)[:min_fixed], default=0)
        return tuple(
            token if count >= min_count else "<*>"
            for token, count in zip(pattern, token_counts)
        )

    def get_template(pattern):
        return (
            generalize(pattern)
            if len(pattern) > 4
            or len(docs_by_candidate[generalize(pattern)]) >= 10 * min_documents
            else pattern
        )

    leaves = defaultdict(set)
    docs_by_candidate = defaultdict(set)
    docs_by_template = defaultdict(set)
    masked_lines = [
        (doc_id, mask_line(line)) for doc_id, text in texts for line in text.split("\n")
    ]
    for _, pattern in masked_lines:
        leaves[len(pattern), pattern[:2]].add(pattern)
    for doc_id, pattern in masked_lines:
        docs_by_candidate[generalize(pattern)].add(doc_id)
    for doc_id, pattern in masked_lines:
        docs_by_template[get_template(pattern)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = docs_by_template[get_template(mask_line(line))]
        return (
            not mask_line(line)
            or len(doc_ids) < min_documents
            or doc_id == min(doc_ids)
        )

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(doc_id, line)),
        )
        for doc_id, text in texts
    ]


def test_generalizes_variable_fields_and_preserves_prose_and_data(spark):
    bodies = [
        f"The of {random_text(n, 7)}\n{n} {n * n} 7\n\nWe like {random_text(n, 1)}"
        for n in range(30)
    ]
    texts = [
        f"Posted by {random_text(n % 6, 1)} in the {random_text(-1 - n % 5, 1)} forum\n{body}\nPage {n} of 30"
        for n, body in enumerate(bodies)
    ]
    rare = ["seen four times only"] * 4
    cleaned = collect_by_doc_id(
        drop_recurring_lines(make_documents_df(spark, texts + rare), keep_first=False)
    )
    assert [cleaned[n].text for n in range(34)] == bodies + rare
    assert {tuple(cleaned[n].dropped) for n in range(30)} == {tuple(cleaned[0].dropped)}
    assert [entry.line for entry in cleaned[0].dropped] == [0, 5] and cleaned[
        0
    ].n_lines == 6


@pytest.mark.parametrize("leaf_bytes", [1 << 20, 300])
def test_large_leaves_match_brute_force_with_single_or_multiple_tasks(
    spark, leaf_bytes
):
    rng = random.Random(1)

    def make_line():
        return " ".join(
            rng.choices(
                ["a", "b", "é", "n7", "<*>"],
                [9, 3, 1, 1, 0.2],
                k=rng.choice([2, 5, 6, 9]),
            )
        )

    texts = [
        (doc_id, "\n".join(make_line() for _ in range(4))) for doc_id in range(150)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = drop_recurring_lines(
            make_documents_df(spark, texts),
            tree=TemplateTree(leaf_bytes=leaf_bytes),
            report=False,
        )
        assert_same_rows(cleaned_df, brute_force_remove_templates(texts))


def test_one_fixed_word_among_numbers_forms_a_template(spark):
    # The timestamps and log lines are synthetic.
    data_lines = [f"{n} {n * n} 7 €" for n in range(5)]
    headers = [
        f"Updated 2024-03-1{n} 12:3{n}\n2024-03-01 12:00:0{n} INFO worker-{n} 200 1{n}ms"
        for n in range(5)
    ]
    docs_df = make_documents_df(
        spark, [f"{header}\n{line}" for header, line in zip(headers, data_lines)]
    )
    assert values(drop_recurring_lines(docs_df, keep_first=False), "text") == data_lines


def test_short_line_templates_require_high_document_frequency(spark):
    # The bylines are synthetic.
    common = [
        line.format(random_text(n, 1))
        for n in range(50)
        for line in ("Posted by {}", "Reply to {} here")
    ]
    rare = [f"We like {random_text(n, 1)}" for n in range(44)]
    cleaned = collect_by_doc_id(
        drop_recurring_lines(
            make_documents_df(spark, common + rare + ["We like cookies"] * 5),
            keep_first=False,
        )
    )
    assert [cleaned[n].text for n in range(149)] == [""] * 100 + rare + [""] * 5


def test_lines_of_different_lengths_never_share_a_leaf():
    prefixes = [
        [b"The", bytes([first, second])]
        for first in range(97, 123)
        for second in range(97, 123)
    ]
    prefixes += [[word.encode(), b"the"] for word in set(random_text(0, 600).split())]
    lines = [
        prefix + [b"x"] * suffix_len
        for prefix in prefixes
        for suffix_len in range(3, 60)
    ]
    assert len(set(map(TemplateTree().leaf, lines))) == len(lines)


def test_handles_edge_case_rows(spark):
    body = "\n".join(random_text(n, 6) for n in range(20_000))
    rows = [
        (1, "menu\nmenu"),
        (2, "menu\r\ntwice"),
        (2, "menu\r\ntwice"),
        (3, None),
        (4, ""),
        (5, " menu "),
    ]
    rows += [(None, "menu\nx"), (None, "x\n \n"), (6, "menu\n" * 20_000 + body)]
    cleaned_df = drop_recurring_lines(
        with_conflicting_columns(make_documents_df(spark, rows)), min_documents=2
    )
    expected = [
        (None, "x"),
        (None, "x\n \n"),
        (1, "menu\nmenu"),
        (2, "twice"),
        (2, "twice"),
        (3, None),
        (4, ""),
    ]
    assert values(cleaned_df, "doc_id", "text") == [*expected, (5, ""), (6, body)]
    assert_input_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data):
    texts = [(row["doc_id"], row["text"]) for row in read(data, "documents")]
    expected = brute_force_remove_templates(texts)
    assert expected != texts
    assert_same_rows(
        queries.deduplicated_lines(spark, data).select("doc_id", "text"), expected
    )
