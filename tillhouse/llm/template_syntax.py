"""Parser for chat templates, which use a small, restricted subset of Jinja syntax.

``{{ value }}`` outputs an expression and ``{# ... #}`` is a comment. The statements are ``if``/``elif``/``else``,
``generation``, which marks text for the training loss, and ``for <name> in messages``. A ``-`` inside a delimiter
strips adjacent whitespace. Expressions are strings, integers, ``true``, ``false`` and names, combined with ``or``,
``and``, ``not``, comparisons, ``~`` (concatenation), ``+``, ``-``, ``%`` and ``| filter``.

There are no calls, subscripts or assignments, and ``message.role`` is a single identifier rather than an attribute
lookup, so a template cannot access Python objects.
"""

from __future__ import annotations

import re
from collections import deque
from typing import Any, NamedTuple

_TAG = re.compile(
    r"\{#.*?#\}|\{([{%])(-?)((?:'(?:\\.|[^\\'])*'|\"(?:\\.|[^\\\"])*\"|[^'\"])*?)(-?)[%}]\}",
    re.DOTALL,
)
_TOKEN = re.compile(
    r"""'(?:\\.|[^\\'])*'|"(?:\\.|[^\\"])*"|[\w.]+|[=!<>]=|\S""", re.DOTALL
)
_STRING_ESCAPES = {"n": "\n", "t": "\t"}
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=")
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(_COMPARISONS, 4),
    "~": 5,
    "+": 6,
    "-": 6,
    "%": 7,
    "|": 8,
}
_NOT_PRECEDENCE = 3


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Node(NamedTuple):
    """A node of the syntax tree.

    Expression kinds are 'constant', 'name' and 'apply' (an operator or filter). Statement kinds are 'sequence',
    'write', 'if', 'generation' and 'for'.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    tags = _tokenize(source)
    return _parse_sequence(tags, "end of template")[0]


def _tokenize(source: str) -> deque[tuple[str, Any]]:
    """Split a template into ('text', string) and (keyword, tokens) pairs. Expression tags use the keyword '{{'."""
    tags, position, strip_leading = deque(), 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        tags.append(("text", text.rstrip() if tag and tag[2] else text))
        if tag:
            position, strip_leading = tag.end(), bool(tag[4])
        if tag and tag[1]:
            tokens = deque(_TOKEN.findall(tag[3]))
            tags.append(
                (tokens.popleft() if tag[1] == "%" and tokens else "{{", tokens)
            )
    tags.append(("end of template", deque()))
    return tags


def _parse_sequence(tags: deque, *end_keywords: str) -> tuple[Node, str, deque]:
    """Parse statements up to one of ``end_keywords``. Return the sequence and the end tag's keyword and tokens."""
    statements = []
    while True:
        keyword, tokens = tags.popleft()
        if keyword in end_keywords and (keyword == "elif" or not tokens):
            return Node("sequence", children=tuple(statements)), keyword, tokens
        statements.append(_parse_statement(keyword, tokens, tags))


def _parse_statement(keyword: str, tokens: Any, tags: deque) -> Node:
    if isinstance(tokens, str):
        return Node("write", children=(Node("constant", tokens),))
    if keyword == "{{":
        return Node("write", children=(_parse_full_expression(tokens),))
    if keyword == "if":
        condition = _parse_full_expression(tokens)
        then_branch, end_keyword, tokens = _parse_sequence(
            tags, "elif", "else", "endif"
        )
        if end_keyword == "elif":
            return Node(
                "if",
                children=(condition, then_branch, _parse_statement("if", tokens, tags)),
            )
        else_branch = (
            _parse_sequence(tags, "endif")[0]
            if end_keyword == "else"
            else Node("sequence")
        )
        return Node("if", children=(condition, then_branch, else_branch))
    if keyword == "generation" and not tokens:
        return Node("generation", children=(_parse_sequence(tags, "endgeneration")[0],))
    if keyword == "for" and list(tokens)[1:] == ["in", "messages"]:
        return Node("for", tokens[0], (_parse_sequence(tags, "endfor")[0],))
    raise TemplateError(f"unexpected {' '.join([keyword, *tokens])!r}")


def _parse_full_expression(tokens: deque) -> Node:
    expr = _value(tokens)
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]!r}")
    return expr


def _value(tokens: deque, parent_precedence: int = 0) -> Node:
    """Parse an expression by precedence climbing, consuming only operators above ``parent_precedence``."""
    expr = _parse_operand(tokens)
    while tokens and _PRECEDENCE.get(tokens[0], 0) > parent_precedence:
        operator = tokens.popleft()
        if operator == "|":
            expr = Node("apply", f"|{_next_token(tokens)}", (expr,))
        else:
            expr = Node(
                "apply", operator, (expr, _value(tokens, _PRECEDENCE[operator]))
            )
    return expr


def _parse_operand(tokens: deque) -> Node:
    token = _next_token(tokens)
    if token == "not":
        return Node("apply", "not", (_value(tokens, _NOT_PRECEDENCE),))
    if token == "(":
        expr = _value(tokens)
        if _next_token(tokens) != ")":
            raise TemplateError("a parenthesis is not closed")
        return expr
    if len(token) > 1 and token[0] in "'\"":
        return Node(
            "constant",
            re.sub(
                r"\\(.)",
                lambda match: _STRING_ESCAPES.get(match[1], match[1]),
                token[1:-1],
            ),
        )
    if token.isdecimal():
        return Node("constant", int(token))
    return (
        Node("constant", token == "true")
        if token in ("true", "false")
        else Node("name", token)
    )


def _next_token(tokens: deque) -> str:
    if not tokens:
        raise TemplateError("a value is incomplete")
    return tokens.popleft()
