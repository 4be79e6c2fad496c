"""Chat template compiler: folds constants, then compiles the remaining AST into nested Python closures.

Templates are sandboxed by construction. A name such as ``message.role`` is not an attribute lookup;
it is resolved against a fixed allowlist at compile time. Only the functions below can be called,
and the only permitted loop is the one over the messages.
"""

import operator
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from tillroll.llm.template_syntax import (
    Block,
    Call,
    Conditional,
    Constant,
    Generation,
    Loop,
    Name,
    Node,
    TemplateError,
    parse,
)


def escape(text: str) -> str:
    r"""Escape special tokens such as ``<|im_end|>`` by replacing ``<|`` with ``<\|`` and doubling backslashes."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """Apply :func:`escape` and also escape newlines, so the text stays on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """Reverse :func:`escape` or :func:`escape_line`."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


class Turn(NamedTuple):
    """Template context for one message. ``number`` is its zero-based index in a conversation of ``length`` messages."""

    role: str
    content: str
    number: int
    length: int


_FUNCTIONS: dict[str, Callable] = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda dividend, divisor: divmod(dividend, divisor)[1],
    "|escape": escape,
    "|escape_line": escape_line,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}
_VARIABLE_RESOLVERS: dict[str, Callable[[Turn], object]] = {
    "message.role": lambda turn: turn.role,
    "message.content": lambda turn: turn.content,
    "loop.index0": lambda turn: turn.number,
    "loop.index": lambda turn: turn.number + 1,
    "loop.first": lambda turn: turn.number == 0,
    "loop.last": lambda turn: turn.number == turn.length - 1,
    "loop.length": lambda turn: turn.length,
}


@dataclass
class RenderBuffer:
    """Accumulates rendered output. ``spans`` holds the code point ranges written inside generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str, is_generated: bool) -> None:
        start, self.length = self.length, self.length + len(text)
        self.pieces.append(text)
        if is_generated and text:
            is_contiguous = self.spans and self.spans[-1][1] == start
            self.spans.append(
                (self.spans.pop()[0] if is_contiguous else start, self.length)
            )

    @property
    def text(self) -> str:
        return "".join(self.pieces)


class Template:
    """A compiled template. ``constants`` defines additional template variables, such as a start token."""

    def __init__(self, source: str, **constants: str | int | bool) -> None:
        self.tree = fold_constants(
            parse(source), {name: Constant(value) for name, value in constants.items()}
        )
        parts = self.tree.parts
        loop_indices = [
            index for index, part in enumerate(parts) if isinstance(part, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over the messages, at its top level."
            )
        sections = (
            Block(parts[: loop_indices[0]]),
            parts[loop_indices[0]].body,
            Block(parts[loop_indices[0] + 1 :]),
        )
        self._opening, self._message, self._closing = (
            _compile_renderer(section, False) for section in sections
        )

    def render(self, turns: Iterable[Turn]) -> RenderBuffer:
        """Render consecutive turns. A conversation can be rendered in chunks and concatenated to get the same text."""
        output = RenderBuffer()
        for turn in turns:
            if turn.number == 0:
                self._opening(turn, output)
            self._message(turn, output)
            if turn.number == turn.length - 1:
                self._closing(turn, output)
        return output


def fold_constants(node: Node, scope: Mapping[str, Node]) -> Node:
    """Resolve names, evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Name(name):
            if name not in scope:
                raise TemplateError(f"The name {name!r} is not available here.")
            return scope[name]
        case Call(function, arguments):
            return _fold_call(
                function,
                tuple(fold_constants(argument, scope) for argument in arguments),
            )
        case Conditional():
            test, then, otherwise = (
                fold_constants(part, scope)
                for part in (node.test, node.then, node.otherwise)
            )
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
        case Block(parts):
            return _fold_block(fold_constants(part, scope) for part in parts)
        case Generation(body):
            return Generation(fold_constants(body, scope))
        case Loop(variable, body):
            loop_scope = {
                name.replace("message.", f"{variable}."): Name(name)
                for name in _VARIABLE_RESOLVERS
            }
            return Loop("message", fold_constants(body, {**scope, **loop_scope}))
    return node


def _fold_call(function: str, arguments: tuple[Node, ...]) -> Node:
    if function not in _FUNCTIONS:
        raise TemplateError(f"There is no filter {function!r}.")
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Call(function, arguments)
    try:
        return Constant(
            _FUNCTIONS[function](*(argument.value for argument in arguments))
        )
    except (TypeError, AttributeError, ZeroDivisionError) as error:
        raise TemplateError(f"{function!r} cannot be applied: {error}") from error


def _fold_block(parts: Iterable[Node]) -> Block:
    merged: list[Node] = []
    for part in (
        inner
        for outer in parts
        for inner in (outer.parts if isinstance(outer, Block) else [outer])
    ):
        if isinstance(part, Constant) and merged and isinstance(merged[-1], Constant):
            merged.append(Constant(f"{merged.pop().value}{part.value}"))
        elif part != Constant(""):
            merged.append(part)
    return Block(tuple(merged))


def _compile_expression(node: Node) -> Callable[[Turn], object]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Name(name):
            return _VARIABLE_RESOLVERS[name]
        case Call(function, arguments):
            apply = _FUNCTIONS[function]
            operands = [_compile_expression(argument) for argument in arguments]
            return lambda turn: apply(*[operand(turn) for operand in operands])
    test, then, otherwise = map(
        _compile_expression, (node.test, node.then, node.otherwise)
    )
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _compile_renderer(
    node: Node, is_generated: bool
) -> Callable[[Turn, RenderBuffer], None]:
    match node:
        case Block(parts):
            renderers = [_compile_renderer(part, is_generated) for part in parts]

            def render_block(turn: Turn, output: RenderBuffer) -> None:
                for render in renderers:
                    render(turn, output)

            return render_block
        case Conditional():
            test = _compile_expression(node.test)
            then = _compile_renderer(node.then, is_generated)
            otherwise = _compile_renderer(node.otherwise, is_generated)
            return lambda turn, output: (then if test(turn) else otherwise)(
                turn, output
            )
        case Generation(body):
            return _compile_renderer(body, True)
        case Loop():
            raise TemplateError(
                "The loop over the messages cannot be nested in another tag."
            )
    evaluate = _compile_expression(node)
    return lambda turn, output: output.write(str(evaluate(turn)), is_generated)
