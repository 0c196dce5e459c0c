"""Learnt formats of credentials. All credentials are made up."""

import math

from staylens.llm import secrets


def test_one_accepting_format_is_enough():
    examples = [f"ab{k}cd{k}ef{k}gh{k}ij{k}k" for k in range(10, 60)]
    strict, usual = secrets.Automaton(examples), secrets.Automaton(examples)
    strict.least = math.inf
    value = examples[7]
    assert not strict.accepts(value) and usual.accepts(value)
    assert secrets.find_spans(f"see {value} here", {"hex": strict, "assign": usual})[1] == [("like_assign", 4, 4 + len(value))]


def test_short_and_dotted_strings_are_judged():
    short = secrets.Automaton([f"k{a}q{b}-x{c}zw" for a in range(10, 20) for b in range(10) for c in range(10, 14)])
    dotted = secrets.Automaton([f"t{a}.u{b}" for a in range(1000, 1040) for b in range(10_000, 10_010)])
    formats = {"assign": short, "hex": dotted}
    text = "so k12q3-x11zw. Then t1001.u10002, see k15q9-x10zw.html or plain.words and 2024.10.12"
    found = secrets.find_spans(text, formats)
    assert found[0] == []
    assert [(kind, text[a:b]) for kind, a, b in found[1]] == [("like_assign", "k12q3-x11zw"), ("like_hex", "t1001.u10002"), ("like_assign", "k15q9-x10zw")]
