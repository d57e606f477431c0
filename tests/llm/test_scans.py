"""Test secret scanning, license detection and URL filtering against regex and pure-Python reference implementations."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_same_rows,
    create_documents_df,
    assign_doc_ids,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, physical_plan
from tidetally.llm import licenses, queries, secrets
from tidetally.llm.license_templates import PASSAGES, TEMPLATES
from tidetally.llm.licenses import BandingConfig, find_licenses
from tidetally.llm.secrets import BASE_RULES, RULES, BlobLedger, Rule, scan_secrets
from tidetally.llm.urls import BLOCK, GlobRule, SiteRule, classify_urls, read_rules
from tidetally.llm.wildcards import WildcardAutomaton
from tidetally.storage import SharedPath

# All credentials here are fake test data.
HEX = "0123456789abcdef"
SECRET_TEXTS = (
    f'😀 Token = "{HEX}" and PASSWORD:short, api_key\':  \'AKIA{"Z" * 14}',
    f"token=secret: {'v' * 12} paſſword={'w' * 12} apikey={'x' * 11} apikey={'y' * 12}",
    f"AKIA{'Q' * 13} AKIAAKIA{'Q' * 10} {HEX[1:]} {HEX.upper()} {HEX}{HEX}",
    f"-----BEGIN RSA PRIVATE KEY----- eyJ{'h' * 9}.{'p' * 9}.{'s' * 9} ghp_{'T' * 36} ftp://me:notreal@example.org",
    f"{HEX} " * 20_000,
)


def either_case(word: str) -> str:
    return "".join(
        f"[{letter}{letter.upper()}]" if letter.isalpha() else letter for letter in word
    )


# Reference versions of the base rules, written independently of the library's patterns.
KEYWORDS = "|".join(
    map(either_case, ["password", "passwd", "secret", "token", "apikey", "api_key"])
)
REFERENCE_RULES = (
    Rule(
        "assign",
        rf"""(?:{KEYWORDS})(?:"|'|) *(?::|=) *(?:"|'|)([-\w+/.=]+)""",
        1,
        12,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z\d]+", 0, 18),
    Rule("hex", r"[\da-f]+", 0, 16),
)


def matches(text: str | None, rules=RULES) -> list[tuple]:
    reference_rules = dict(zip(BASE_RULES, REFERENCE_RULES, strict=True))
    findings = [
        (
            match.start(0 if rule.whole_match else rule.group),
            order,
            rule.kind,
            match.end(rule.group),
        )
        for order, rule in enumerate(reference_rules.get(rule, rule) for rule in rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_scan_secrets_handles_edge_cases(as_if_large, tmp_path):
    rows = [
        *edge_case_rows(),
        *assign_doc_ids(SECRET_TEXTS, 100),
        (100, SECRET_TEXTS[0]),
        (None, SECRET_TEXTS[1]),
    ]
    findings_df = scan_secrets(create_documents_df(as_if_large, rows), str(tmp_path))
    assert_same_rows(
        findings_df.drop("blob_id"), [(doc_id, matches(text)) for doc_id, text in rows]
    )
    assert matches(SECRET_TEXTS[0])[:2] == [("assign", 2, 27), ("hex", 11, 27)]
    assert {kind for text in SECRET_TEXTS for kind, _, _ in matches(text)} == {
        rule.kind for rule in RULES
    }


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = BlobLedger(SharedPath(spark, tmp_path))
    old_text, new_text = SECRET_TEXTS[:2]

    def scan_and_count_pairs(rows, rules):
        versions_df = create_df(spark, rows, "path STRING, revision INT, text STRING")
        findings_df = scan_secrets(
            versions_df, str(tmp_path), ["path", "revision"], rules
        )
        assert_same_rows(
            findings_df,
            [
                (
                    *row[:2],
                    hashlib.sha256(row[2].encode()).hexdigest(),
                    matches(row[2], rules),
                )
                for row in rows
            ],
        )
        return sum(len(entry.rule_versions) for entry in ledger.entries().collect())

    history = [("a", 1, old_text), ("b", 1, old_text)]
    assert scan_and_count_pairs(history, BASE_RULES) == 3
    assert scan_and_count_pairs([*history, ("moved", 2, old_text)], BASE_RULES) == 3
    assert scan_and_count_pairs([*history, ("a", 2, new_text)], BASE_RULES) == 6
    assert (
        scan_and_count_pairs(
            [*history, ("a", 2, new_text)],
            [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{17,}")],
        )
        == 8
    )


def test_rescan_does_not_shuffle_previously_scanned_text(
    as_if_large, tmp_path, monkeypatch
):
    rows = assign_doc_ids([generate_text(seed, 20) for seed in range(9)])
    plans = []
    original_scan = secrets._scan
    scan_secrets(create_documents_df(as_if_large, rows), str(tmp_path))
    monkeypatch.setattr(
        secrets,
        "_scan",
        lambda blobs, rules: plans.append(physical_plan(blobs))
        or original_scan(blobs, rules),
    )
    updated_df = create_df(
        as_if_large, [*rows, (9, SECRET_TEXTS[0])], "doc_id BIGINT, text STRING"
    )
    assert (
        scan_secrets(updated_df, str(tmp_path)).filter("size(findings) > 0").count()
        == 1
    )
    semi_join_left_plan = (
        plans[0].partition("LeftSemi")[2].partition("BroadcastExchange")[0]
    )
    assert "text#" in semi_join_left_plan and "Exchange" not in semi_join_left_plan


def test_secret_findings_on_sample_data(spark):
    def format_findings(findings):
        return ",".join(":".join(map(str, span)) for span in findings)

    expected = []
    for doc_id, text in sample_rows():
        base_findings = matches(text, BASE_RULES)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_findings)
            for rule in BASE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_findings(base_findings).encode()).hexdigest(),
                format_findings(matches(text)),
            )
        )
    assert_same_rows(queries.secret_findings(spark, data_dir("sf0.001")), expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f"é token={HEX} password = '{'v' * 11}'", f"ApiKey: AKIA{'Z' * 14}"]
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts}), tmp_path / "documents.parquet"
    )
    spans = ["assign:2:24,hex:8:24", "assign:0:26,access:8:26"]
    digests = [hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in spans]
    expected = [(0, 1, 0, 1, digests[0], spans[0]), (1, 1, 1, 0, digests[1], spans[1])]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected)


def license_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_finds_every_template_at_any_offset(as_if_large):
    rows, expected = edge_case_rows(), []
    for license_id, template_text in TEMPLATES:
        commented = template_text.upper().replace(" ", "\n * ", 2)
        for words_before, words_after in ((0, 0), (1, 9), (2, 0), (37, 20)):
            doc_id = 1000 + len(rows)
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, words_before)} {commented} {generate_text(-doc_id, words_after)}",
                )
            )
            expected.append((doc_id, words_before, license_id, 1.0))
    notices_df = find_licenses(create_documents_df(as_if_large, rows))
    assert_same_rows(
        notices_df.select("key.doc_id", "first_word", "license", "containment"),
        expected,
    )


def test_find_licenses_handles_edited_fragmented_and_similar_notices(spark):
    passage = dict(PASSAGES)["MIT"]
    words = license_words(passage)
    fragmented_text = " ".join(
        f"{' '.join(words[start : start + 3])} {generate_text(start, 30)}"
        for start in range(len(words))
    )
    rows = [
        (
            1,
            f"{generate_text(1, 20_000)} {passage.replace('obtaining', 'who has got')}",
        ),
        (2, fragmented_text),
        (3, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (3, "Licensed under CC BY-NC 4.0. All rights reserved."),
        (None, "under the GNU General Public License, version 2"),
        (5, "All rights are reserved under the GNU General Public Library"),
    ]
    notices_df = find_licenses(create_documents_df(spark, rows)).selectExpr(
        "key.doc_id", "first_word", "license", "containment < 1"
    )
    assert_same_rows(
        notices_df,
        [
            (1, 20_000, "MIT", True),
            (3, 1, "CC-BY-NC-4.0", False),
            (3, 7, "Proprietary", False),
            (None, 0, "GPL-2.0", False),
        ],
    )


def test_banding_meets_recall_target_for_shortest_template(spark):
    assert (
        1 - 1 / BandingConfig().window
    ) ** BandingConfig().bands <= 1 - BandingConfig().recall
    rows = assign_doc_ids(
        [
            f"{generate_text(seed, 5 + seed % 4)} all rights reserved {generate_text(-seed, 6)}"
            for seed in range(2000)
        ]
    )
    assert find_licenses(create_documents_df(spark, rows)).count() >= 1998
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(create_documents_df(spark, rows), [("short", "two words")])


def license_shingles(text: str | None) -> list[tuple]:
    words = license_words(text or "")
    return list(zip(words, words[1:], words[2:], strict=False))


TEMPLATE_SHINGLES = [
    (name, license_shingles(template_text)) for name, template_text in TEMPLATES
]


def brute_force_notices(text: str | None) -> list[tuple]:
    """Return (first word, license, containment) tuples by checking every template at every word offset."""
    doc_shingles = license_shingles(text)
    candidates = []
    groups = []
    doc_set = set(doc_shingles)
    for template_id, (name, shingles) in enumerate(TEMPLATE_SHINGLES):
        template_set = set(shingles)
        window_size = len(shingles) + (len(shingles) + 2 + 9) // 10
        for start in range(len(doc_shingles) if template_set & doc_set else 0):
            if doc_shingles[start] in template_set and (
                start == 0 or doc_shingles[start - 1] not in template_set
            ):
                shared = template_set.intersection(
                    doc_shingles[start : start + window_size]
                )
                if len(shared) / len(template_set) >= 0.9:
                    end = (
                        max(doc_shingles.index(shingle, start) for shingle in shared)
                        + 2
                    )
                    cost = len(template_set) - 2 * len(shared)
                    candidates.append(
                        (
                            start,
                            end,
                            (
                                cost,
                                start,
                                template_id,
                                name,
                                len(shared) / len(template_set),
                            ),
                        )
                    )
    for match in sorted(candidates):
        if not groups or match[0] > max(end for _, end, _ in groups[-1]):
            groups.append([])
        groups[-1].append(match)
    best_matches = [
        (start, name, containment)
        for _, start, _, name, containment in (
            min(match[2] for match in group) for group in groups
        )
    ]
    grant_starts = [start for start, name, _ in best_matches if name != "Proprietary"]
    return [
        notice
        for notice in best_matches
        if notice[0] in grant_starts
        or not any(0 <= start - notice[0] <= 60 for start in grant_starts)
    ]


def test_notices_match_brute_force_containment(as_if_large):
    rng = random.Random(0)

    def generate_mutated_passage() -> str:
        words = rng.choice(PASSAGES)[1].split()
        for i in rng.sample(range(len(words)), rng.randint(0, 2)):
            words[i] = rng.choice(["", "other", f"{words[i]} {words[i - 1]}"])
        return " ".join(
            [*words, generate_text(rng.random(), rng.choice([0, 0, 3, 70]))]
        )

    rows = assign_doc_ids(
        [" ".join(generate_mutated_passage() for _ in range(6)) for _ in range(150)]
    )
    notices_df = find_licenses(create_documents_df(as_if_large, rows)).select(
        "key.doc_id", "first_word", "license", "containment"
    )
    assert_same_rows(
        notices_df,
        [
            (doc_id, *notice)
            for doc_id, text in rows
            for notice in brute_force_notices(text)
        ],
    )


def test_license_notices_on_sample_data(spark):
    expected = [(doc_id, brute_force_notices(text)) for doc_id, text in sample_rows()]
    assert any(notices for _, notices in expected)
    assert_same_rows(
        queries.license_notices(spark, data_dir("sf0.001")).select("doc_id", "notices"),
        expected,
    )


def test_standard_headers_match_only_their_own_license(spark):
    def make_gnu_header(name: str, version: str) -> str:
        return (
            "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
            f"{name} General Public License as published by the Free Software Foundation; either version {version} "
            "of the License, or (at your option) any later version."
        )

    bsd_2_clause = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    )
    headers = {
        "GPL-2.0": make_gnu_header("", "2"),
        "GPL-3.0": make_gnu_header("", "3"),
        "AGPL-3.0": make_gnu_header("Affero", "3"),
        "LGPL-3.0": make_gnu_header("Lesser", "3"),
        "LGPL-2.1": make_gnu_header("Lesser", "2.1"),
        "CC-BY-NC-4.0": "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
        "BSD-2-Clause": bsd_2_clause,
        "BSD-3-Clause": f"{bsd_2_clause} 3. Neither the name of Made Up Things, Inc. nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission.",
    }
    rows = assign_doc_ids(
        [
            f"Copyright 2020 Made Up Things, Inc. All rights reserved.\n{text}"
            for text in headers.values()
        ]
    )
    assert_same_rows(
        find_licenses(create_documents_df(spark, rows)).select("key.doc_id", "license"),
        enumerate(headers),
    )


def test_finds_all_notices_in_large_document(spark):
    text = "".join(
        f"Copyright {n} {'made up name ' * 17}All rights reserved.\n"
        for n in range(40_000)
    )
    assert len(text) > 10**7
    assert find_licenses(create_documents_df(spark, [(1, text)])).count() == 40_000


def test_find_licenses_handles_catalog_too_large_to_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr(
        licenses, "broadcast_if_few", lambda df: df.hint("shuffle_hash")
    )
    template_rows = [(n, f"license {n}", generate_text(n, 200)) for n in range(500)]
    catalog_df = create_df(
        as_if_large, template_rows, "template INT, license STRING, text STRING"
    )
    docs_df = create_documents_df(
        as_if_large,
        [
            (1, f"{generate_text(-1_000, 30)} {generate_text(77, 190)}"),
            (2, generate_text(1_001, 300)),
        ],
    )
    assert_same_rows(
        find_licenses(docs_df, catalog_df).select(
            "key.doc_id", "first_word", "template"
        ),
        [(1, 30, 77)],
    )


GLOB_TOKENS = ["a", "b", "/", "é", "*", "?", "\\*", "[a/]", "[é/]"]


def glob_to_regex(glob: str) -> str:
    wildcards = {"?": "[^/]", "*": "[^/]*", "[a/]": "[a/]", "[é/]": "[é/]"}
    tokens = re.findall(r"\\.|\*+|\[..]|.", glob, re.DOTALL)
    return "".join(
        ".*" if token.startswith("**") else wildcards.get(token, re.escape(token[-1]))
        for token in tokens
    )


@given(
    st.lists(
        st.lists(st.sampled_from(GLOB_TOKENS), max_size=7).map("".join), max_size=40
    ),
    st.lists(st.text("ab/é*😀", max_size=8), max_size=20),
)
def test_automaton_matches_regex_reference(globs, texts):
    expected = [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), text)
            ),
            -1,
        )
        for text in texts
    ]
    assert (
        WildcardAutomaton(globs).first_matches(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_patterns_can_span_multiple_machine_words():
    rng = random.Random(0)
    hosts = ["".join(rng.choices("abc", k=rng.randint(20, 150))) for _ in range(200)]
    automaton = WildcardAutomaton([f"*.{host}/**" for host in hosts])
    assert automaton.words > 100
    assert automaton.first_matches(
        pa.array([f".www.{host}/x" for host in hosts])
    ).tolist() == list(range(200))


def match_longest_rule(url: str | None) -> tuple:
    host, path = (
        re.search(r"://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_rule and longest_rule.name,
        longest_rule and longest_rule.verdict,
    )


def test_site_rules_handle_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://",
        "://org/",
        "http://EXAMPLE.org",
        "http://example.org?/es/",
        "https://a.b.Example.ORG/es/x?y#z",
        "http://example.org/ES/",
        "http://example.org/en/1",
        "http://example.org/en/2",
        "http://badexample.org/es/",
        "http://example.org:80/es/",
        "http://x.net/.example.org/es/",
        "http://É.com/de/\n",
        "a://x.com/fr/://example.org/es/",
        "http://x.com#/de/",
        f"http://{'a.' * 20_000}com/de/{'b' * 20_000}",
    ]
    rows = [*assign_doc_ids(urls), (None, urls[7]), (7, urls[7])]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id BIGINT, url STRING")
    )
    classified_df = classify_urls(
        pages_df, queries.SITE_RULES, globs=(), default="open"
    ).select("page.page_id", "host", "path", "rule", "verdict")
    expected = [(page_id, *match_longest_rule(url)) for page_id, url in rows]
    canonical_url_verdicts = {5: "allow", 6: "allow", 12: "block"}
    assert_same_rows(
        classified_df,
        [
            (*row[:4], row[4] or canonical_url_verdicts.get(row[0], "open"))
            for row in expected
        ],
    )


def test_falls_back_to_globs_when_no_site_rule_matches(spark):
    urls = [
        "http://big-casino.net/",
        "http://casino.org/",
        "http://x.net/casino",
        "http://x.net/a/b.exe?c",
        "http://x.net/*/1",
    ]
    pages_df = create_df(spark, assign_doc_ids(urls), "page_id BIGINT, url STRING")
    assert_same_rows(
        classify_urls(
            pages_df, [SiteRule("allow", "org", "/"), SiteRule(BLOCK, "net", "/*/")]
        ).select("page.page_id", "rule", "verdict"),
        [
            (0, None, "block"),
            (1, "org/", "allow"),
            (2, None, "allow"),
            (3, None, "block"),
            (4, "net/*/", "block"),
        ],
    )
    assert classify_urls(pages_df, [], [GlobRule(BLOCK, "**")]).filter(
        "verdict = 'block'"
    ).count() == len(urls)


def test_obfuscated_urls_are_classified_by_canonical_form(spark):
    blocked = [
        "example.org:80/es/",
        "example.org./es/",
        "me:x@example.org:1/es/",
        "example.org.//x/../%45s/.",
        "x.net/a.EXE",
        "x.net/a.%65xe",
        "x.net/a.%2565xe",
        "free-bets.net",
        "ok.net@casino.net/",
        "ｃasino。net/",
        "x.xxx:8080",
    ]
    allowed = [
        "oilspills.net/",
        "antispam.net/",
        "casino@x.net/",
        "x.net/a.exe/",
        "example.org:80/es/../fr",
    ]
    pages_df = create_df(
        spark, [(f"http://{url}",) for url in blocked + allowed], "url STRING"
    )
    expected = [
        (f"http://{url}", "block" if url in blocked else "allow")
        for url in blocked + allowed
    ]
    assert_same_rows(
        classify_urls(pages_df, queries.SITE_RULES).select("page.url", "verdict"),
        expected,
    )


def test_table_rules_give_same_verdicts_with_multiple_passes(spark):
    rows = [
        *((1, BLOCK, f"site{n}.net") for n in range(40)),
        (1, "allow", "site7.net/ok"),
    ]
    rows += [(2, "x", "**z"), (0, "y", "**/z"), (3, None, "")]
    sites, globs = read_rules(
        create_df(spark, rows, "priority INT, verdict STRING, pattern STRING")
    )
    verdicts = {
        "a.site39.net/z": BLOCK,
        "site7.net/ok/1": "allow",
        "site0.net:1": BLOCK,
        "b/z": "y",
        "b/az": "x",
    }
    pages_df = create_df(spark, [(f"a://{url}",) for url in verdicts], "url STRING")
    classified_df = classify_urls(pages_df, sites, globs, automaton_bits=5_000).select(
        "page.url", "verdict"
    )
    assert_same_rows(
        classified_df, [(f"a://{url}", verdict) for url, verdict in verdicts.items()]
    )


def test_url_activates_few_state_words_with_large_rule_set():
    automaton = WildcardAutomaton(
        [SiteRule(BLOCK, f"site{n}.example.net").glob for n in range(10_000)]
    )
    urls = pa.array([f".www.site{n}.example.net/a" for n in range(9_990, 10_010)])
    assert automaton.first_matches(urls).tolist() == [*range(9_990, 10_000), *[-1] * 10]
    assert automaton.words > 3_000 and automaton.live_words(urls)[2].sum() <= 20


def test_url_verdicts_on_sample_data(spark):
    def get_expected_classification(url):
        host, path, rule, verdict = match_longest_rule(url)
        blocked_terms = {
            "casino",
            "bets",
            "xxx",
            "adult",
            "pills",
            "spam",
            "ads",
        } & set(re.split("[.-]", host))
        return host, path, rule, verdict or ("block" if blocked_terms else "allow")

    pages = pq.read_table(f"{data_dir('sf0.01')}/pages.parquet").to_pylist()
    result_df = queries.url_verdicts(spark, data_dir("sf0.01")).drop("glob")
    assert_same_rows(
        result_df,
        [
            (page["page_id"], *get_expected_classification(page["url"]))
            for page in pages
        ],
    )
