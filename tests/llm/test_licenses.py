"""Test license detection on known notices and against brute-force template matching."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from gapsight.llm import queries
from gapsight.llm.license_templates import TEMPLATES
from gapsight.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df, prose, words
from tests.support import get_query_plan, collect_sorted

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_license_match(tokens, templates, min_dice):
    """Score every span of a sentence; return (best license, its Dice coefficient, all licenses)."""
    bigrams = list(pairwise(tokens))
    num_distinct, matches = len(set(bigrams)), []
    for license_id, template in templates:
        match_positions = [i for i, bigram in enumerate(bigrams) if bigram in template]
        for start in match_positions:
            candidates = []
            for span in (
                bigrams[start : end + 1] for end in match_positions if end >= start
            ):
                overlap = len(template & set(span))
                template_size = len(template)
                padding = max(min(num_distinct, template_size) - len(set(span)), 0)
                dice = 2 * overlap / (len(set(span)) + padding + template_size)
                cost = template_size + len(span) + padding - 3 * overlap
                if (
                    dice >= min_dice
                    and span.count(span[0]) == span.count(span[-1]) == 1
                ):
                    candidates.append((cost, -dice, license_id, start, len(span)))
            matches += sorted(candidates, key=lambda candidate: candidate[1:])[:1]
    covered_positions, licenses = set(), set()
    for _, _, license_id, start, length in sorted(matches):
        if covered_positions.isdisjoint(range(start, start + length)):
            covered_positions.update(range(start, start + length))
            licenses.add(license_id)
    if not licenses:
        return None, None, []
    neg_dice, license_id = min(match[1:3] for match in matches if match[2] in licenses)
    return license_id, -neg_dice, sorted(licenses)


def test_each_template_matches_its_own_license(spark):
    rows = [(doc_id, notice) for doc_id, (_, notice) in enumerate(TEMPLATES)]
    actual = collect_sorted(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "license", "dice"
    )
    assert actual == [
        (doc_id, license_id, 1.0) for doc_id, (license_id, _) in enumerate(TEMPLATES)
    ]


@pytest.mark.parametrize("min_dice", [0.8, 0.5])
def test_pruning_bounds_preserve_all_matches(spark, min_dice):
    rng = random.Random(9)
    templates = [
        (license_id, set(pairwise(tokenize_words(notice))))
        for license_id, notice in TEMPLATES
    ]
    rows, expected = [], []
    for doc_id in range(400):
        tokens = tokenize_words(rng.choice(TEMPLATES)[1])
        position = rng.randrange(len(tokens))
        max_edit_size = len(tokens) // 2
        tokens[position : position + rng.randint(0, max_edit_size)] = words(
            rng, rng.randint(0, max_edit_size)
        )
        bigrams = set(pairwise(tokens))
        license_id, dice, licenses = brute_force_license_match(
            tokens, templates, min_dice
        )
        for name, template in templates:
            if (
                sentence_dice := 2
                * len(bigrams & template)
                / (len(bigrams) + len(template))
            ) >= min_dice:
                assert dice >= (sentence_dice if name in licenses else min_dice)
        rows.append((doc_id, " ".join(tokens)))
        expected.append((doc_id, license_id, dice, licenses))
    result_df = scan_licenses(make_documents_df(spark, rows), min_dice=min_dice)
    assert (
        collect_sorted(result_df, "doc_id", "license", "dice", "licenses") == expected
    )


def test_detects_wrapped_flattened_and_mid_sentence_notices_without_blank_lines(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for license_id, notice in TEMPLATES:
        prefix, suffix = prose(rng, 300), prose(rng, 300)
        for text in (
            f"{prefix}\n{textwrap.fill(notice, 25)}\n{suffix}",
            f"{prefix}. {notice} {suffix}",
            f"{prefix} {' '.join(tokenize_words(notice))} {suffix}",
        ):
            expected.append((len(rows), license_id, 1.0, [license_id]))
            rows.append((len(rows), text))
    assert collect_sorted(scan_licenses(make_documents_df(spark, rows))) == expected


def test_detects_licenses_in_modified_and_adjacent_notices(spark):
    notices = dict(reversed(TEMPLATES))
    filler = prose(random.Random(4), 300)
    # Synthetic variations of real license notices.
    cases = [
        (notices["MIT"].replace("merge,", prose(random.Random(5), 25)), ["MIT"]),
        (notices["MIT"].replace("merge,", "la " * 500), ["MIT"]),
        (" ".join(notices["MIT"].split()[:52]), ["MIT"]),
        (
            notices["BSD-3-Clause"].replace("the copyright holder", "Somebody"),
            ["BSD-3-Clause"],
        ),
        (
            f"{notices['ISC']} All rights reserved {notices['MIT']}",
            ["ISC", ALL_RIGHTS_RESERVED, "MIT"],
        ),
        (
            "Licensed under CC BY 4.0, licensed under CC BY-SA 4.0",
            ["CC-BY-4.0", "CC-BY-SA-4.0"],
        ),
        ("Released under the MIT License " * 3_000, ["MIT"]),
        ("SPDX-License-Identifier: Zlib", []),
        ("Licensed under the Apache License, Version 1.1", []),
    ]
    texts = [f"{filler}\n{textwrap.fill(notice, 60)}\n{filler}" for notice, _ in cases]
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    assert collect_sorted(result_df, "doc_id", "licenses") == list(
        enumerate(licenses for _, licenses in cases)
    )


def test_detects_notices_at_any_position_in_edge_case_rows(spark):
    long_text = prose(random.Random(1), 100_000)
    comment = textwrap.indent(textwrap.fill(TEMPLATES[0][1].upper(), 60), "# ")
    rows = [
        (1, f"{long_text}\nReleased under the MIT licence!"),
        (2, f"# Some program\r\n#\r\n{comment}\n\n{long_text}"),
        (
            3,
            "Copyright 2020 Somebody. All rights reserved. Licensed under CC BY-NC 4.0.",
        ),
        (4, "The licence to fish is released by the harbour office."),
        (5, None),
        (6, ""),
        (6, ""),
        (None, "ALL RIGHTS RESERVED"),
    ]
    assert collect_sorted(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "license", "licenses"
    ) == [
        (1, "MIT", ["MIT"]),
        (2, "MIT", ["MIT"]),
        (3, "CC-BY-NC-4.0", ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED]),
        *((doc_id, None, []) for doc_id in (4, 5, 6, 6)),
        (None, ALL_RIGHTS_RESERVED, [ALL_RIGHTS_RESERVED]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_query_detects_sample_notices_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.license_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result_df))
    docs_df = queries.read_table(spark, sample_dir, "documents")
    with_notice_df = docs_df.where(
        "text RLIKE '(?m)^(.*(icensed|Released) under .*|All rights reserved)[.]$'"
    )
    assert set(collect_sorted(with_notice_df, "doc_id")) <= set(
        collect_sorted(result_df.dropna(), "doc_id")
    )
    assert (
        result_df.dropna()
        .join(docs_df, "doc_id")
        .where("text NOT RLIKE 'icense|reserved'")
        .isEmpty()
    )
