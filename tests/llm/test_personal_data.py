"""Tests for personal data (PII) detection. All names, numbers and addresses here are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from templatelens.llm import gazetteers, jobs
from templatelens.llm.personal_data import (
    MIN_PROBABILITY,
    PersonalDataScan,
    find_personal_data,
)
from templatelens.llm.weak_supervision import Labeler, VotePattern, fit
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_prose

SYMMETRIC_LABELER = Labeler(if_negative=(0.4, 0.5, 0.1), if_positive=(0.1, 0.5, 0.4))
CASES = {
    "Ask Dr. Maria Garcia about it.": [("name", "Maria Garcia")],
    "😀 Dear Priya Zzyzx, welcome.": [("name", "Priya Zzyzx")],
    "My name is Olga Petrova.": [("name", "Olga Petrova")],
    "Dear Mr. Kwame Mensah": [("name", "Kwame Mensah")],
    f"Born{' .' * 200}:{' ' * 500}1984-03-07": [("birthdate", "1984-03-07")],
    "My Visa card 4111 1111 1111 1112 has a wrong check digit.": [],
    "It is under the General Public License.": [],
    "We saw the Blue Lagoon.": [],
    "Call (202) 555-0143 today.": [("phone", "(202) 555-0143")],
    "Call +1 (202) 555-0143 today.": [("phone", "+1 (202) 555-0143")],
    "Your order 202-555-0143 has left.": [],
    "SSN: 219-09-9999": [("ssn", "219-09-9999")],
    "Write it like 000-00-0000 there.": [],
    "She was born on 1984-03-07.": [("birthdate", "1984-03-07")],
    "It opened on 1984-03-07.": [],
    "Pay to DE89 3704 0044 0532 0130 00 now.": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "Amex 3782 822463 10005 expired.": [("card", "3782 822463 10005")],
    "Tracking 9400100000000000000011 is late.": [],
    "Mail ann [at] example [dot] org soon.": [("email", "ann [at] example [dot] org")],
    "He lives at 12 Maple Street, alone.": [("address", "12 Maple Street")],
    "version 10.0.0.1 by info@example.com": [
        ("ip", "10.0.0.1"),
        ("email", "info@example.com"),
    ],
}


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(extract_digits(text)[::-1])
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda ip: max(map(int, ip.split("."))) < 256,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 8 <= len(extract_digits(phone)) <= 15,
    ),
}


def build_baseline_report(text):
    spans = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
    }
    serialized = ",".join(span for matches in spans.values() for span in matches)
    return *map(len, spans.values()), hashlib.sha256(serialized.encode()).hexdigest()


def test_base_spans_match_baseline_regexes(spark, tmp_path):
    rng = random.Random(4)
    fragments = [*"  ,,..--+@_(😀٣x0", "a@b.c", "1.2", ".255", "0256"]
    fragments += ["+49 30", "4111 1111 1111 1111", "555"]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(400)]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (None, rows[1][1]),
        (2, rows[3][1]),
        (500, "a@b.c_d@e.f"),
    ]
    rows += [
        (501, "1.2.3.00000000000004 1.2.3.99999999999"),
        (502, "a@b.org 1.1.1.1, " * 3000),
    ]
    expected = [(doc_id, *build_baseline_report(text or "")) for doc_id, text in rows]
    assert all(sum(row[n] > 0 for row in expected) >= 3 for n in (1, 2, 3, 4))
    # The baseline regexes would take hours or overflow the stack on these inputs.
    rows += [(600, "x" * 300_000 + " @"), (601, "7" * 300_000), (602, "7 " * 100_000)]
    expected += [(doc_id, *build_baseline_report("")) for doc_id in (600, 601, 602)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.personal_data_spans(spark, str(tmp_path)).drop("spans"), expected
    )


@pytest.fixture(scope="module", params=["alone", "with the sample corpus"])
def found(spark, sample, request):
    texts = [*CASES, *(generate_prose(n).title() for n in range(5))]
    corpus_texts = (
        []
        if request.param == "alone"
        else [row["text"] for row in sample.rows("documents")]
    )
    findings = find_personal_data(
        make_documents(spark, list(enumerate(texts + corpus_texts)))
    )
    findings = findings.filter(f"doc_id < {len(texts)}").collect()
    return {
        texts[n]: [(s.kind, texts[n][s.start : s.end]) for s in spans]
        for n, spans in findings
    }


@pytest.mark.parametrize("text", CASES)
def test_classifier_adds_spans_when_labelers_agree(found, text):
    assert found[text] == CASES[text]


def test_title_case_prose_has_no_false_positives(found):
    assert not any(spans for text, spans in found.items() if text not in CASES)


def planted(seed):
    """Return prose with one injected phrase and a set containing its PII span, if any."""
    rng = random.Random(seed)
    known_name = (
        f"{rng.choice(gazetteers.GIVEN_NAMES)} {rng.choice(gazetteers.FAMILY_NAMES)}"
    )
    unknown_name = " ".join(
        re.findall(r"\w+", generate_prose(f"name {seed}", 2))
    ).title()
    phone = f"{rng.randint(201, 989)}-555-{rng.randint(100, 199):04}"
    date = f"19{rng.randint(40, 99)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"
    card_numbers = (f"4{rng.randrange(10**15):015}" for _ in range(99))
    context, value, is_personal = rng.choice(
        [
            ("our colleague", rng.choice([known_name] * 9 + [unknown_name]), True),
            ("our colleague", known_name, True),
            ("with", known_name, True),
            ("ask Mrs", unknown_name, True),
            ("please call", phone, True),
            ("was born", date, True),
            *[("across the", unknown_name, False)] * 6,
            ("invoice", phone, False),
            ("opened", date, False),
            (
                "card",
                next(number for number in card_numbers if not is_card(number)),
                False,
            ),
        ]
    )
    prefix = f"{generate_prose(seed, 10)} {context} "
    spans = {(seed, len(prefix), len(prefix + value))} if is_personal else set()
    return f"{prefix}{value} {generate_prose(-seed, 10)}", spans


def test_injected_spans_are_detected_and_spark_scores_match_model(spark):
    texts, spans = zip(*map(planted, range(3000)))
    scan = PersonalDataScan(make_documents(spark, list(enumerate(texts))))
    expected = set().union(*spans)
    actual = {
        (n, span.start, span.end)
        for n, spans in scan.findings().collect()
        for span in spans
    }
    assert len(actual & expected) >= 0.99 * len(actual) and len(
        actual & expected
    ) >= 0.97 * len(expected)
    no_vote_probs = {}
    for row in scan.scored().collect():
        expected_prob = scan.classifiers[row.proposer].probability(
            row.votes, row.features
        )
        assert row.probability == pytest.approx(expected_prob)
        if row.proposer == "name" and not any(row.votes):
            no_vote_probs[row.features[2]] = row.probability
    # "colleague" is not in any gazetteer, but the classifier has learned that names follow it.
    prob_after_article, prob_after_colleague = sorted(no_vote_probs.values())
    assert prob_after_article < 0.5 and prob_after_colleague >= MIN_PROBABILITY


def test_model_recovers_reliabilities_and_beats_majority_vote_on_held_out_data():
    rng = random.Random(1)
    reliabilities = [0.95, 0.9, 0.65, 0.6, 0.6]

    def generate_example():
        label = rng.choice([1, -1])
        votes = [
            label * (rng.random() < 0.6) * (1 if rng.random() < p else -1)
            for p in reliabilities
        ]
        return (
            tuple(votes),
            ("long" if (label > 0) == (rng.random() < 0.8) else "short",),
            label,
        )

    counts = Counter(generate_example()[:2] for _ in range(20_000))
    model = fit(
        [VotePattern(*pattern, n) for pattern, n in counts.items()],
        [SYMMETRIC_LABELER] * len(reliabilities),
    )
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.04)
    assert model.weights["long"] > 0 > model.weights["short"]
    held_out = [generate_example() for _ in range(4000)]
    model_correct = sum(
        (model.probability(v, f) > 0.5) == (label > 0) for v, f, label in held_out
    )
    majority_correct = sum(
        (sum(votes) > 0) == (label > 0) for votes, _, label in held_out
    )
    assert model_correct > 0.87 * len(held_out) > majority_correct


def test_empty_input_keeps_prior_and_returns_no_findings(spark):
    assert fit([], [SYMMETRIC_LABELER, SYMMETRIC_LABELER]).probability(
        [1, 0], ["long"]
    ) == pytest.approx(0.8)
    assert find_personal_data(make_documents(spark, [])).collect() == []
