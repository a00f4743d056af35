"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.llm import chat, jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.template_compiler import ChatTemplate, fold_constants
from tillhouse.llm.template_syntax import TemplateError, parse

ADVERSARIAL_FRAGMENTS = [
    *chat.INSTRUCT_CONTROL_STRINGS,
    "\\",
    "<\\/s>",
    "[",
    "<",
    "INST]",
    "/s>",
    "\n",
    " ",
    "🙂",
    "{{ bos_token }}",
]


def looping(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def expected_audit(conv_id, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return (
        conv_id,
        len(turns),
        digests[0],
        len(assistant_text),
        digests[1],
        chat.instruct_template().render(turns).size,
    )


def test_constant_folding_inlines_settings_and_literals():
    source = "a {# note #}{{ (name | upper) ~ 1 + 5 % 3 }} {%- if not on or x %} b {% elif y %}c"
    source += "{% else %}d{% endif -%} e"
    assert fold_constants(parse(source), {"name": "n", "on": False}) == fold_constants(
        parse("a N3 b e"), {}
    )


def test_renders_conditionals_filters_and_loop_variables():
    body = "{% if loop.first and m.role != 'x' %}^{% elif loop.index0 % 2 == 1 %}*{% else %}-{% endif %}"
    body += "{{ loop.index }}/{{ loop.length }}"
    body += "{% generation %}{{ m.content | trim | lower ~ '<e>' }}{% endgeneration %}"
    rendered = ChatTemplate(looping(body) + "{{ '}}\\n' }}", ["<e>"]).render(
        [("u", " A "), ("a", "<E>"), ("u", "")]
    )
    assert "".join(rendered.parts) == "^1/3a<e>*2/3<\\e><e>-3/3<e>}}\n"
    assert rendered.loss_spans == [(4, 8), (12, 19), (23, 26)]


@pytest.mark.parametrize(
    "source",
    [
        *map(
            looping,
            [
                "{{ m.content.__class__ }}",
                "{{ m['role'] }}",
                "{{ open('x') }}",
                "{{ m.role | eval }}",
            ],
        ),
        *map(
            looping,
            [
                "{{ messages }}",
                "{% import os %}",
                "{% if true %}",
                "{{ (1 }}",
                "{{ 1 + }}",
                "{{ x",
            ],
        ),
        looping(looping("")),
        looping("") + "{{ m.role }}",
        looping("") * 2,
        "no loop",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source, [])


def test_messages_cannot_inject_turns():
    rng = random.Random(0)
    template = chat.instruct_template()
    for _ in range(2000):
        texts = [
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(5)))
            for _ in range(4)
        ]
        turns = [
            (rng.choice(["user", "assistant", texts[0]]), text) for text in texts[1:]
        ]
        assert chat.parse_turns("".join(template.render(turns).parts)) == turns


def test_renders_conversation_with_loss_spans_on_assistant_turns(spark, tmp_path):
    turns = [
        (1, 2, "assistant", "🙂 </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
    ]
    (row,) = jobs.formatted_chats(
        spark, write_corpus(tmp_path, conversations=turns), True
    ).collect()
    assert (
        row.text
        == "<s>[ROLE]system[TEXT]Be brief[/TEXT][INST]Hi[/INST][ANSWER]🙂 <\\/s></s>[ANSWER]"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["🙂 <\\/s>"]


@pytest.mark.parametrize("scale", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_edge_case_and_long_conversations_round_trip(spark, tmp_path, scale):
    long_conversation = [
        (
            ["user", "assistant"][turn % 2],
            f"{ADVERSARIAL_FRAGMENTS[turn % len(ADVERSARIAL_FRAGMENTS)]} {turn}",
        )
        for turn in range(200)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_conversation)]
    rows += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (3, None, "user", "last"),
        (3, 5, None, "a"),
        (3, 5, "user", "c"),
        *[(3, 5, "user", "b")] * 2,
    ]
    rows += [(None, 0, "user", "whose?"), (None, 1, "assistant", "nobody's")]
    random.Random(1).shuffle(rows)
    turns_df = read_table(
        spark, write_corpus(tmp_path, conversations=rows), "conversations"
    )
    with settings(spark, scale):
        assert collect_sorted_rows(
            chat.audit_formatted(
                chat.format_conversations(turns_df, chat.instruct_template(), 7)
            )
        ) == [
            expected_audit(None, [("user", "whose?"), ("assistant", "nobody's")]),
            expected_audit(1, long_conversation),
            expected_audit(2, [("assistant", text or "") for text in EDGE_CASE_TEXTS]),
            expected_audit(
                3,
                [
                    ("", "a"),
                    ("user", "b"),
                    ("user", "b"),
                    ("user", "c"),
                    ("user", "last"),
                ],
            ),
        ]
