"""Compile chat templates into Python closures.

A template has exactly one message loop, and each iteration can access only the current message and
its position. Any slice of a conversation can therefore be rendered independently, and rendering
time is linear in the input size.
"""

import operator
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from claimlens.llm.template_syntax import (
    Block,
    Conditional,
    Constant,
    MessageLoop,
    Generation,
    Name,
    Node,
    Operation,
    TemplateError,
    Write,
    parse,
)

MESSAGE_NAMES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.index",
    "loop.length",
    "loop.first",
    "loop.last",
)

_OPERATORS: dict[str, Callable] = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: f"{left}{right}",
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "list": lambda *items: items,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}
_ESCAPE_SEQUENCE = re.compile(r"\\([0-9a-f]+);")


@dataclass(frozen=True)
class ChatTemplate:
    """A template's source, the control strings escaped by ``| escape``, and named constants."""

    source: str
    control_strings: tuple[str, ...] = ()
    constants: Mapping[str, object] = field(default_factory=dict)


@dataclass
class RenderBuffer:
    """Accumulated output and the code point spans written by ``generation`` blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[tuple, RenderBuffer], object]


class CompiledTemplate:
    """A template compiled into closures for its prefix, message loop body and suffix."""

    def __init__(self, template: ChatTemplate):
        operators = _OPERATORS | {"|escape": make_escaper(template.control_strings)}
        self.tree = fold(parse(template.source), template.constants, operators)
        statements = self.tree.statements
        loop_indices = [
            i
            for i, statement in enumerate(statements)
            if isinstance(statement, MessageLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one top-level loop over the messages"
            )
        self._before = _compile_tree(
            Block(statements[: loop_indices[0]]), (), operators
        )
        self._each = _compile_tree(
            statements[loop_indices[0]].body, MESSAGE_NAMES, operators
        )
        self._after = _compile_tree(
            Block(statements[loop_indices[0] + 1 :]), (), operators
        )

    def render(
        self, messages: Collection[tuple[str, str]], offset: int, total: int
    ) -> RenderBuffer:
        """Render (role, text) pairs starting at ``offset`` in a conversation of ``total`` messages."""
        output = RenderBuffer()
        if offset == 0:
            self._before((), output)
        for i, (role, text) in enumerate(messages, offset):
            self._each((role, text, i, i + 1, total, i == 0, i + 1 == total), output)
        if offset + len(messages) == total:
            self._after((), output)
        return output


def make_escaper(control_strings: Collection[str]) -> Callable[[str], str]:
    r"""Return a function that escapes all control strings in a text; ``unescape`` reverses it.

    Backslashes and the first character of each control string are replaced with ``\hex;``.
    """
    if any(re.search(r"^$|^[0-9a-f;]|\\", control) for control in control_strings):
        raise TemplateError(
            "a control string could be mistaken for part of an escape sequence"
        )
    alternatives = "|".join(map(re.escape, ["\\", *control_strings]))
    pattern = re.compile(f"(?={alternatives}).", re.DOTALL)
    return lambda text: pattern.sub(lambda m: f"\\{ord(m[0]):x};", text)


def unescape(text: str) -> str:
    """Decode the escape sequences in ``text`` to restore the original string."""
    return _ESCAPE_SEQUENCE.sub(lambda m: chr(int(m[1], 16)), text)


def fold(
    node: Node, constants: Mapping[str, object], operators: Mapping[str, Callable]
) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""

    def fold_node(node: Node) -> Node:
        match node:
            case Name(name) if name in constants:
                return Constant(constants[name])
            case Operation(symbol, operands):
                if symbol not in operators:
                    raise TemplateError(f"unknown filter {symbol}")
                operands = tuple(map(fold_node, operands))
                if all(isinstance(operand, Constant) for operand in operands):
                    return Constant(
                        operators[symbol](*(operand.value for operand in operands))
                    )
                return Operation(symbol, operands)
            case Conditional(test, then_branch, else_branch):
                test = fold_node(test)
                if isinstance(test, Constant):
                    return fold_node(then_branch if test.value else else_branch)
                return Conditional(test, fold_node(then_branch), fold_node(else_branch))
            case Write(child) | Generation(child) | MessageLoop(child):
                return type(node)(fold_node(child))
            case Block(statements):
                return _merge_statements(map(fold_node, statements))
        return node

    try:
        return fold_node(node)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(
            f"a constant expression cannot be computed: {error}"
        ) from error


def _merge_statements(statements: Iterable[Node]) -> Block:
    merged: list[Node] = []
    for node in statements:
        for statement in node.statements if isinstance(node, Block) else (node,):
            match merged[-1:], statement:
                case _, Write(Constant("")):
                    pass
                case [Write(Constant(previous))], Write(Constant(current)):
                    merged[-1] = Write(Constant(f"{previous}{current}"))
                case _:
                    merged.append(statement)
    return Block(tuple(merged))


def _compile_tree(
    root: Node, names: tuple[str, ...], operators: Mapping[str, Callable]
) -> Closure:
    """Compile a folded AST into a closure taking the values of ``names`` and an output buffer."""

    def compile_node(node: Node, in_generation: bool = False) -> Closure:
        match node:
            case Constant(value):
                return lambda values, output: value
            case Name(name) if name in names:
                slot = names.index(name)
                return lambda values, output: values[slot]
            case Name(name):
                raise TemplateError(f"{name} is not defined here")
            case Operation(symbol, operands):
                return _compile_call(
                    operators[symbol], [compile_node(operand) for operand in operands]
                )
            case Conditional(test, then_branch, else_branch):
                return _compile_conditional(
                    *(
                        compile_node(child, in_generation)
                        for child in (test, then_branch, else_branch)
                    )
                )
            case Write(value):
                return _compile_write(compile_node(value))
            case Block(statements):
                return _in_order(
                    [compile_node(statement, in_generation) for statement in statements]
                )
            case Generation(body) if not in_generation:
                return _compile_generation(compile_node(body, in_generation=True))
        raise TemplateError("loops and generation blocks cannot be nested")

    return compile_node(root)


def _compile_call(function: Callable, operands: list[Closure]) -> Closure:
    return lambda values, output: function(
        *[operand(values, output) for operand in operands]
    )


def _compile_conditional(
    test: Closure, then_branch: Closure, else_branch: Closure
) -> Closure:
    return lambda values, output: (
        then_branch if test(values, output) else else_branch
    )(values, output)


def _compile_write(expression: Closure) -> Closure:
    def write(values: tuple, output: RenderBuffer) -> None:
        text = str(expression(values, output))
        output.parts.append(text)
        output.length += len(text)

    return write


def _in_order(steps: list[Closure]) -> Closure:
    def run(values: tuple, output: RenderBuffer) -> None:
        for step in steps:
            step(values, output)

    return run


def _compile_generation(body: Closure) -> Closure:
    def render_with_loss_span(values: tuple, output: RenderBuffer) -> None:
        start = output.length
        body(values, output)
        output.loss_spans.append((start, output.length))

    return render_with_loss_span
