"""Parser and abstract syntax tree (AST) for the chat template language.

    {{ value }}                                          output
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}       exactly once, at the top level
    {% generation %} ... {% endgeneration %}             text the model is trained to generate
    {# comment #}

A dash inside a tag delimiter, as in ``{%-``, strips whitespace on that side. Values are strings,
integers, ``true``, ``false`` and names. The operators, from lowest to highest precedence, are
``a if test else b``, ``or``, ``and``, ``not``, comparisons and ``in``, ``+ - ~``, ``%`` and ``| filter``.
"""

import ast
import re
from collections import deque
from dataclasses import dataclass

_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{_STRING_PATTERN}|[^'\"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'\"])*?%\}}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|[\w.]+|[=!<>]=|\S")
_OPERATOR_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: str | int | bool


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operator or filter applied to its arguments."""

    function: str
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order."""

    parts: tuple["Node", ...]


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass(frozen=True)
class Loop:
    variable: str
    body: Block


Node = Constant | Name | Call | Conditional | Block | Generation | Loop


def parse(source: str) -> Block:
    """Parse template source into an AST."""
    return _Parser(source).block()


class _Parser:
    """Recursive descent parser over a single token stream, in which literal text is a :class:`Constant`."""

    def __init__(self, source: str) -> None:
        self._tokens: deque[str | Constant] = deque()
        tags = _TAG_PATTERN.findall(source)
        for previous_tag, text, next_tag in zip(
            ["", *tags], _TAG_PATTERN.split(source), [*tags, ""], strict=True
        ):
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"A tag is not closed in {text!r}.")
            text = text.lstrip() if previous_tag[-3:-2] == "-" else text
            self._tokens.append(
                Constant(text.rstrip() if next_tag[2:3] == "-" else text)
            )
            if next_tag.startswith(("{{", "{%")):
                tag_content = next_tag[2:-2].removeprefix("-").removesuffix("-")
                self._tokens.extend(
                    [next_tag[:2], *_TOKEN_PATTERN.findall(tag_content), next_tag[-2:]]
                )

    def block(self, *end_keywords: str) -> Block:
        """Parse nodes up to a tag that starts with one of ``end_keywords``, or to the end of the input."""
        parts = []
        while self._tokens:
            if self._accept("{{"):
                parts.append(self._expression())
                self._expect("}}")
            elif not self._accept("{%"):
                parts.append(self._tokens.popleft())
            elif self._tokens[0] in end_keywords:
                break
            else:
                parts.append(self._statement())
        return Block(tuple(parts))

    def _statement(self) -> Node:
        if self._accept("if"):
            return self._branches()
        if self._accept("generation"):
            return Generation(self._body("endgeneration"))
        self._expect("for")
        variable = self._tokens.popleft()
        self._expect("in", "messages")
        return Loop(variable, self._body("endfor"))

    def _body(self, end_keyword: str) -> Block:
        self._expect("%}")
        body = self.block(end_keyword)
        self._expect(end_keyword, "%}")
        return body

    def _branches(self) -> Conditional:
        test = self._expression()
        self._expect("%}")
        then = self.block("elif", "else", "endif")
        if self._accept("elif"):
            return Conditional(test, then, self._branches())
        if self._accept("else"):
            return Conditional(test, then, self._body("endif"))
        self._expect("endif", "%}")
        return Conditional(test, then, Block(()))

    def _expression(self) -> Node:
        value = self._operation(0)
        if not self._accept("if"):
            return value
        test = self._operation(0)
        return Conditional(
            test, value, self._expression() if self._accept("else") else Constant("")
        )

    def _operation(self, level: int) -> Node:
        if level == len(_OPERATOR_PRECEDENCE):
            return self._filtered()
        if _OPERATOR_PRECEDENCE[level] == ("not",):
            return (
                Call("not", (self._operation(level),))
                if self._accept("not")
                else self._operation(level + 1)
            )
        left = self._operation(level + 1)
        while operator := self._accept(*_OPERATOR_PRECEDENCE[level]):
            right = self._operation(level + 1)
            short_circuits = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuits.get(operator, Call(operator, (left, right)))
        return left

    def _filtered(self) -> Node:
        value = self._atom()
        while self._accept("|"):
            value = Call(f"|{self._tokens.popleft()}", (value,))
        return value

    def _atom(self) -> Node:
        token = self._tokens.popleft()
        if token == "(":
            value = self._expression()
            self._expect(")")
            return value
        if token in ("true", "false"):
            return Constant(token == "true")
        if re.fullmatch(_STRING_PATTERN, token):
            return Constant(ast.literal_eval(token))
        if token.isdecimal():
            return Constant(int(token))
        if all(part.isidentifier() for part in token.split(".")):
            return Name(token)
        raise TemplateError(f"Expected a value, but found {token!r}.")

    def _accept(self, *choices: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in choices
            else None
        )

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                found = repr(self._tokens[0]) if self._tokens else "the end"
                raise TemplateError(f"Expected {token!r}, but found {found}.")
