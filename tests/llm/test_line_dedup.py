from collections import Counter
from os.path import commonprefix

import pytest

from billwright.llm import queries
from billwright.llm.line_dedup import remove_repeated_lines
from billwright.llm.suffix_array import build_suffix_array
from tests.llm.corpora import by_id, collect_as_dicts, documents, with_clashing_columns
from tests.support import records


def trimmed_lines(text):
    return [line.strip(" \t\v\f\r") for line in text.split("\n")] if text else []


def brute_force(texts, min_lines, min_chars):
    """Remove previously seen runs of lines that meet both length thresholds.

    Return {doc_id: (deduplicated text, removed line count, maximal removed runs)}.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, runs = trimmed_lines(text), []
        for start in range(len(lines)):
            for end in reversed(range(start + min_lines, len(lines) + 1)):
                run = tuple(lines[start:end])
                is_maximal = not runs or end > runs[-1][1]
                if (
                    is_maximal
                    and run in seen
                    and sum(len(line) + 1 for line in run) >= min_chars
                ):
                    runs.append((start, end))
                if any(run):
                    seen.add(run)
        removed_indices = {index for run in runs for index in range(*run)}
        kept_lines = [
            line
            for n, line in enumerate((text or "").split("\n"))
            if n not in removed_indices
        ]
        results[doc_id] = (
            "\n".join(kept_lines) if removed_indices else text,
            len(removed_indices),
            runs,
        )
    return results


def collect_dedup_results(deduped_df):
    return {
        doc_id: (row["text"], row["n_removed_lines"], records(row["removed_runs"]))
        for doc_id, row in by_id(deduped_df).items()
    }


def test_line_dedup_matches_brute_force(spark, shop, texts):
    results = collect_dedup_results(queries.line_dedup(spark, shop.dir))

    assert results == brute_force(texts, 1, 1)
    line_counts = Counter(
        line for text, *_ in results.values() for line in trimmed_lines(text) if line
    )
    assert line_counts == {
        line: 1 for text in texts.values() for line in trimmed_lines(text) if line
    }


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    # The copyright notice is synthetic test data.
    texts = [f"a{n}\nAll rights reserved.\nb{n}\n\n \nc{n}\n*\nd{n}" for n in range(3)]

    deduped = by_id(remove_repeated_lines(documents(spark, [*texts, "e\n\n\n*\nf"])))

    assert [deduped[n]["text"] for n in range(4)] == [
        texts[0],
        "a1\nb1\n\n \nc1\nd1",
        "a2\nb2\n\n \nc2\nd2",
        "e\n\n\nf",
    ]


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark, prose, small_tasks):
    sequences = ["banana", "bandana", "banana", "a" * 19, "ab" * 9, "z"]
    sequences += ["".join(prose.random.choices("ab", k=30)) for _ in range(5)]
    rows = [
        (key, 0, n, letter)
        for key, s in enumerate(sequences)
        for n, letter in enumerate(s)
    ]
    sorted_suffixes = sorted(sequences[key][n:] for key, _, n, _ in rows)

    index = build_suffix_array(
        spark.createDataFrame(rows, ["key", "sequence", "position", "symbol"])
    )

    assert sorted(index.ranks.collect()) == [
        (key, n, sorted_suffixes.index(sequences[key][n:]) + 1) for key, _, n, _ in rows
    ]
    adjacent_pairs = enumerate(zip(["", *sorted_suffixes], sorted_suffixes), start=1)
    assert sorted(index.lcp.collect()) == [
        (rank, len(commonprefix(pair)))
        for rank, pair in adjacent_pairs
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(4, 1), (1, 16)])
def test_random_low_cardinality_lines_match_brute_force(
    spark, prose, min_lines, min_chars
):
    lines = ["", "}", " } ", "else", "a longer line", "a line that is long enough\r"]
    texts = [
        "\n".join(prose.random.choices([*lines, str(n)], k=n % 14)) for n in range(400)
    ]
    texts += ["else\n" * 9, "}\nelse\n" * 6]

    deduped_df = remove_repeated_lines(documents(spark, texts), min_lines, min_chars)

    assert collect_dedup_results(deduped_df) == brute_force(
        dict(enumerate(texts)), min_lines, min_chars
    )


def test_removes_only_repeated_lines_from_long_document(spark):
    lines = [f"line {n}" for n in range(60_000)]
    repeated = lines[100:104]
    docs = documents(
        spark, ["\n".join(lines + repeated), "\n".join(["new", *repeated, "end"])]
    )

    deduped = by_id(remove_repeated_lines(docs, min_lines=2, min_chars=1))

    assert [deduped[0]["text"], deduped[1]["text"]] == ["\n".join(lines), "new\nend"]
    assert deduped[1]["removed_runs"] == [{"start": 1, "end": 5}]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (4, "twice"),
        (4, "twice"),
        (4, "other", None, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, "other\nlast")]), "n_lines"
    )

    deduped = collect_as_dicts(remove_repeated_lines(docs, min_chars=4))

    assert Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_removed_lines"]) for r in deduped
    ) == {
        (1, None, 0, 0): 1,
        (2, "", 0, 0): 1,
        (3, "\n", 2, 0): 1,
        (4, "twice", 1, 0): 1,
        (4, "", 1, 1): 1,
        (4, "other", 1, 0): 1,
        (None, "last", 2, 1): 1,
    }


def test_handles_empty_input(spark):
    assert collect_as_dicts(remove_repeated_lines(documents(spark, []))) == []
