"""Compile chat templates to closures, with settings substitution, constant folding and dead branch elimination.

Text that is constant after folding belongs to the template and is written verbatim. All other values come from the
conversation and are escaped on output, so a message cannot inject a fake turn.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import chain
from typing import Any

from tillhouse.llm.template_syntax import Node, TemplateError, parse

_OPERATIONS = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "~": lambda left, right: f"{left}{right}",
    "+": lambda left, right: operator.index(left) + operator.index(right),
    "-": lambda left, right: operator.index(left) - operator.index(right),
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|length": len,
}
_LOOP_NAMES = ("loop.index0", "loop.index", "loop.first", "loop.last", "loop.length")


class RenderBuffer:
    """Accumulates rendered text and the (start, end) spans included in the training loss, in code points."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.loss_spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


RenderStep = Callable[[Sequence, RenderBuffer], None]


class ChatTemplate:
    """A compiled template: an optional prefix, exactly one loop over ``messages``, and an optional suffix.

    ``settings`` are named constants. Any of the ``control_strings`` found in a message is escaped by inserting a
    backslash after its first character. Backslashes already in the message are doubled.
    """

    def __init__(
        self,
        source: str,
        control_strings: Collection[str],
        settings: Mapping[str, Any] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "a control string needs two or more characters, and no backslash"
            )
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        self._needs_escape = re.compile("|".join([r"\\", *control_patterns]))
        self.tree = fold_constants(parse(source), settings or {})
        statements = self.tree.children
        loop_indices = [
            index
            for index, statement in enumerate(statements)
            if statement.kind == "for"
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one loop over messages, at its top level"
            )
        loop = statements[loop_indices[0]]
        self._opening = self._step(
            Node("sequence", children=statements[: loop_indices[0]]), ()
        )
        self._turn = self._step(
            loop.children[0],
            (f"{loop.value}.role", f"{loop.value}.content", *_LOOP_NAMES),
        )
        self._closing = self._step(
            Node("sequence", children=statements[loop_indices[0] + 1 :]), ()
        )

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> RenderBuffer:
        """Render (role, content) pairs, optionally as a slice at ``offset`` in a conversation of ``total`` messages."""
        total = len(messages) if total is None else total
        out = RenderBuffer()
        if offset == 0:
            self._opening((), out)
        for index, (role, content) in enumerate(messages, offset):
            self._turn(
                (
                    role,
                    content,
                    index,
                    index + 1,
                    index == 0,
                    index + 1 == total,
                    total,
                ),
                out,
            )
        if offset + len(messages) == total:
            self._closing((), out)
        return out

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def _step(self, node: Node, names: Sequence[str]) -> RenderStep:
        """Compile a statement to a closure whose scope argument holds the values of ``names``."""
        if node.kind == "for":
            raise TemplateError(
                "a template needs exactly one loop over messages, at its top level"
            )
        if node.kind == "write" and node.children[0].kind == "constant":
            text = node.children[0].value
            return lambda _, out: out.write(text)
        if node.kind == "write":
            evaluate = _compile_expression(node.children[0], names)
            return lambda scope, out: out.write(self.escape(str(evaluate(scope))))
        if node.kind == "if":
            condition = _compile_expression(node.children[0], names)
            then_step, else_step = (
                self._step(branch, names) for branch in node.children[1:]
            )
            return lambda scope, out: (then_step if condition(scope) else else_step)(
                scope, out
            )
        steps = [self._step(child, names) for child in node.children]
        is_generation = node.kind == "generation"

        def render_block(scope: Sequence, out: RenderBuffer) -> None:
            start = out.size
            num_prior_spans = len(out.loss_spans)
            for step in steps:
                step(scope, out)
            if is_generation:
                out.loss_spans[num_prior_spans:] = [(start, out.size)]

        return render_block


def fold_constants(node: Node, settings: Mapping[str, Any]) -> Node:
    """Return an equivalent tree with settings substituted, constant expressions evaluated and dead branches removed."""
    node = node._replace(
        children=tuple(fold_constants(child, settings) for child in node.children)
    )
    is_constant = [child.kind == "constant" for child in node.children]
    if node.kind == "name" and node.value in settings:
        return Node("constant", settings[node.value])
    if node.kind == "apply" and node.value not in _OPERATIONS:
        raise TemplateError(f"unknown filter {node.value!r}")
    if node.kind == "apply" and all(is_constant):
        return Node(
            "constant",
            _OPERATIONS[node.value](*(child.value for child in node.children)),
        )
    if node.kind == "apply" and node.value in ("and", "or") and is_constant[0]:
        return node.children[bool(node.children[0].value) == (node.value == "and")]
    if node.kind == "if" and is_constant[0]:
        return node.children[1 if node.children[0].value else 2]
    if node.kind == "write":
        return _split_concat_writes(node.children[0])
    return _flatten_statements(node.children) if node.kind == "sequence" else node


def _split_concat_writes(expr: Node) -> Node:
    """Split a concatenation into one write per operand, so that constant operands are not escaped."""
    if expr.kind == "apply" and expr.value == "~":
        return _flatten_statements(
            [_split_concat_writes(operand) for operand in expr.children]
        )
    return Node(
        "write",
        children=(
            Node("constant", str(expr.value)) if expr.kind == "constant" else expr,
        ),
    )


def _flatten_statements(statements: Sequence[Node]) -> Node:
    """Flatten nested sequences into one and merge adjacent constant writes."""
    merged, text = [], ""
    for statement in chain.from_iterable(
        node.children if node.kind == "sequence" else [node] for node in statements
    ):
        if statement.kind == "write" and statement.children[0].kind == "constant":
            text += statement.children[0].value
        else:
            merged = [*merged, *_constant_write(text), statement]
            text = ""
    return Node("sequence", children=(*merged, *_constant_write(text)))


def _constant_write(text: str) -> list[Node]:
    return [Node("write", children=(Node("constant", text),))] if text else []


def _compile_expression(node: Node, names: Sequence[str]) -> Callable[[Sequence], Any]:
    if node.kind == "constant":
        return lambda _: node.value
    if node.kind == "name":
        if node.value not in names:
            raise TemplateError(f"unknown name {node.value!r}")
        return operator.itemgetter(names.index(node.value))
    operation = _OPERATIONS[node.value]
    operands = [_compile_expression(child, names) for child in node.children]
    return lambda scope: operation(*[operand(scope) for operand in operands])
