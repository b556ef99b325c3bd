"""Parser and AST for chat templates, which use a small, restricted subset of Jinja.

``{{ expression }}`` outputs a value and ``{# ... #}`` is a comment. Supported statements are
``if``, ``elif`` and ``else``; ``generation``, which marks the output a model is trained on; and a
single ``for message in messages`` loop. A ``-`` inside a delimiter strips adjacent whitespace.

Expressions support strings, integers, lists, names, ``+ - % ~``, comparisons, ``in``, ``and``,
``or``, ``not``, ``a if test else b`` and filters such as ``| trim``. ``message.role`` is parsed as
a single name. Attribute access, calls and assignments are not supported, so templates cannot
execute arbitrary Python.
"""

import ast
import re
from collections import deque
from dataclasses import dataclass

from claimlens.errors import SettingsError


class TemplateError(SettingsError):
    """Raised when a chat template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    operator: str
    operands: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """An ``if`` statement or conditional expression."""

    test: "Node"
    yes: "Node"
    no: "Node"


@dataclass(frozen=True)
class Write:
    value: "Node"


@dataclass(frozen=True)
class Block:
    statements: tuple["Node", ...] = ()


@dataclass(frozen=True)
class Generation:
    body: "Node"


@dataclass(frozen=True)
class MessageLoop:
    body: "Node"


Node = (
    Constant | Name | Operation | Conditional | Write | Block | Generation | MessageLoop
)

_STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING_LITERAL}|[^'\"])*?)(-?)[}}%]\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING_LITERAL}|\w+|[=!<>]=|\S", re.DOTALL)
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
_NOT, _FILTER = 4, 9
_PRECEDENCE = {"if": 1, "or": 2, "and": 3, "+": 6, "-": 6, "~": 7, "%": 8, "|": _FILTER}
_PRECEDENCE |= dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in", "not"), 5)


def parse(source: str) -> Block:
    """Parse a template into an AST."""
    return _parse_block(_split_tags(source), closers=())[0]


def _split_tags(source: str) -> deque["Write | _Tag"]:
    """Split a template into ``Write`` nodes and statement tags, in source order."""
    items: deque[Write | _Tag] = deque()
    position, lstrip_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is never closed in {text!r}")
        text = text.lstrip() if lstrip_next else text
        items.append(Write(Constant(text.rstrip() if tag and tag[2] else text)))
        if tag:
            position, lstrip_next = tag.end(), bool(tag[4])
            if tag[1]:
                items.append(
                    _Tag(tag[3]) if tag[1] == "%" else Write(_Tag(tag[3]).rest())
                )
    return items


def _parse_block(
    items: deque, closers: tuple[str, ...]
) -> tuple[Block, str, "_Tag | None"]:
    """Parse until a keyword in ``closers``; return the block, keyword and remainder of its tag."""
    statements: list[Node] = []
    while items:
        item = items.popleft()
        if isinstance(item, Write):
            statements.append(item)
        elif (keyword := item.take()) in closers:
            if keyword != "elif":
                item.finish()
            return Block(tuple(statements)), keyword, item
        elif keyword == "if":
            statements.append(_parse_if(item.rest(), items))
        elif keyword == "generation":
            item.finish()
            statements.append(Generation(_parse_block(items, ("endgeneration",))[0]))
        elif keyword == "for":
            item.finish("message", "in", "messages")
            statements.append(MessageLoop(_parse_block(items, ("endfor",))[0]))
        else:
            raise TemplateError(f"unexpected statement {keyword!r}")
    if closers:
        raise TemplateError(f"{closers[-1]} is missing")
    return Block(tuple(statements)), "", None


def _parse_if(test: Node, items: deque) -> Conditional:
    then_branch, keyword, tag = _parse_block(items, ("elif", "else", "endif"))
    if keyword == "elif":
        return Conditional(test, then_branch, _parse_if(tag.rest(), items))
    return Conditional(
        test,
        then_branch,
        _parse_block(items, ("endif",))[0] if keyword == "else" else Block(),
    )


class _Tag:
    """A precedence-climbing parser for the tokens of a single tag."""

    def __init__(self, source: str):
        self._source = source.strip()
        self._tokens = deque(_TOKEN.findall(source))

    def take(self, expected: str | None = None) -> str:
        if not self._tokens or expected not in (None, self._tokens[0]):
            raise TemplateError(f"expected {expected or 'more'} in {self._source!r}")
        return self._tokens.popleft()

    def finish(self, *expected: str) -> None:
        for token in expected:
            self.take(token)
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[0]!r} in {self._source!r}")

    def rest(self) -> Node:
        node = self._expression()
        self.finish()
        return node

    def _skips(self, token: str) -> bool:
        return bool(self._tokens) and self._tokens[0] == token and bool(self.take())

    def _expression(self, min_precedence: int = 0) -> Node:
        node = self._operand()
        while (
            self._tokens
            and (precedence := _PRECEDENCE.get(self._tokens[0], 0)) > min_precedence
        ):
            node = self._continued(node, self.take(), precedence)
        return node

    def _continued(self, left: Node, operator: str, precedence: int) -> Node:
        match operator:
            case "|":
                return Operation(f"|{self.take()}", (left,))
            case "if":
                test = self._expression(precedence)
                else_branch = (
                    self._expression() if self._skips("else") else Constant("")
                )
                return Conditional(test, left, else_branch)
            case "or":
                return Conditional(left, left, self._expression(precedence))
            case "and":
                return Conditional(left, self._expression(precedence), left)
            case "not":
                return Operation(
                    "not", (self._continued(left, self.take("in"), precedence),)
                )
        return Operation(operator, (left, self._expression(precedence)))

    def _operand(self) -> Node:
        token = self.take()
        if token == "not":
            return Operation("not", (self._expression(_NOT),))
        if token == "(":
            node = self._expression()
            self.take(")")
            return node
        if token == "[":
            elements = [self._expression()]
            while self._skips(","):
                elements.append(self._expression())
            self.take("]")
            return Operation("list", tuple(elements))
        if token.lower() in _KEYWORD_VALUES:
            return Constant(_KEYWORD_VALUES[token.lower()])
        return (
            self._name(token)
            if token.isidentifier()
            else Constant(self._literal(token))
        )

    def _name(self, identifier: str) -> Name:
        if self._skips("."):
            return Name(f"{identifier}.{self.take()}")
        if self._skips("["):
            field = self._literal(self.take())
            self.take("]")
            return Name(f"{identifier}.{field}")
        return Name(identifier)

    def _literal(self, token: str) -> object:
        try:
            return ast.literal_eval(token.replace("\n", "\\n"))
        except (SyntaxError, ValueError):
            raise TemplateError(f"unexpected {token!r} in {self._source!r}") from None
