import pytest
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, with_conflicting_columns
from wherewhen.llm.license_rules import NAME, RULES, parse_rules
from wherewhen.llm.license_terms import (
    COPYLEFT_LICENSES,
    PERMISSIVE_LICENSES,
    TERMS,
    keep_licensed,
    license_evidence,
    license_inventory,
    license_terms,
)
from wherewhen.runtime import create_local_dataframe, pin

# Synthetic license notices with typical wording, mapped to their expected terms.
NOTICES = {
    None: "unstated",
    "": "unstated",
    "It is not licensed under the MIT License.": "unstated",
    "Ünïcode first.\nBSD 3-Clause, they say": "permissive",
    "Copyright 2020. All rights reserved. ISC License": "permissive",
    "ISC license or GPLv2; again: ISC license": "copyleft",
    "CC BY-SA 4.0": "copyleft",
    "CC BY-NC-SA 4.0": "restricted",
    "All rights reserved.": "restricted",
}


@pytest.fixture(scope="module")
def notices(spark):
    rows = [
        (doc_id, text, "web" if doc_id % 2 else None)
        for doc_id, text in enumerate(NOTICES)
    ]
    return pin(
        with_conflicting_columns(
            create_local_dataframe(
                spark, rows, "doc_id bigint, text string, source string"
            )
        )
    )


def test_each_license_family_has_a_rule_and_one_category():
    assert all(
        any(f"{rule.label}-".startswith(f"{family}-") for rule in RULES)
        for family in PERMISSIVE_LICENSES + COPYLEFT_LICENSES
    )
    assert not set(PERMISSIVE_LICENSES) & set(COPYLEFT_LICENSES)


def test_most_restrictive_terms_take_precedence(notices):
    assert (
        dict(notices.select("text", license_terms(F.col("text"))).collect()) == NOTICES
    )


def test_filters_documents_by_allowed_terms(notices):
    def get_retained_ids(*args):
        return sorted(row.doc_id for row in keep_licensed(notices, *args).collect())

    assert get_retained_ids() == [0, 1, 2, 3, 4]
    assert get_retained_ids(["unstated"], 1.0) == list(range(len(NOTICES)))
    assert get_retained_ids(
        ["restricted"], 0.0, parse_rules("house-rules say they say", NAME)
    ) == [3]
    with pytest.raises(ValueError, match="Unknown terms: free"):
        get_retained_ids(["free"])


def test_evidence_quotes_original_text_verbatim(notices):
    evidence_df = license_evidence(notices.filter("doc_id IN (0, 1, 2, 3, 5)")).drop(
        "confidence"
    )
    assert sorted(evidence_df.collect()) == [
        (3, "bsd-3-clause", 2, 5, "BSD 3-Clause,"),
        (5, "gpl-2", 3, 4, "GPLv2;"),
        (5, "isc", 0, 2, "ISC license"),
        (5, "isc", 5, 7, "ISC license"),
    ]


def test_inventory_counts_each_document_once_per_label(notices):
    subset_df = notices.filter("doc_id IN (0, 1, 2, 4, 5)")
    unlabelled = [(None, None, 4, 16), ("web", None, 2, 0)]
    labelled = [
        (None, "isc"),
        (None, "rights-reserved"),
        ("web", "isc"),
        ("web", "gpl-2"),
    ]
    expected = unlabelled + [(*key, 2, 14) for key in labelled]
    assert normalize_rows(
        license_inventory(subset_df.union(subset_df)).collect()
    ) == normalize_rows(expected)


@pytest.mark.parametrize(
    "operator", [keep_licensed, license_evidence, license_inventory]
)
def test_scans_text_once_without_python_udfs(notices, no_docs, operator):
    plan = get_executed_plan(operator(notices))
    assert plan.count("array_intersect") == 1 and "Python" not in plan
    assert operator(no_docs).collect() == []


def test_edge_case_rows_pass_through_when_all_terms_are_allowed(odd_docs):
    filtered_df = keep_licensed(odd_docs, TERMS)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
