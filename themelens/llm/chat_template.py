"""Chat templates, compiled to Python functions.

A template is text with tags:

- ``{{ expression }}`` writes a value,
- ``{% for name in expression %}`` ... ``{% endfor %}`` repeats its body; inside,
  ``first`` and ``last`` tell whether it is the first or last turn of the loop,
- ``{% if expression %}`` ... ``{% elif expression %}`` ... ``{% else %}`` ... ``{% endif %}``,
- ``{% generation %}`` ... ``{% endgeneration %}`` marks what a model learns to write.

Expressions know text and number literals, names, fields (``turn.role``), ``+``,
comparisons, ``and``, ``or``, ``not``, ``a if b else c`` and filters (``turn.text | escape``).
Nothing else can be reached: fields are looked up in dictionaries only, and
only the filters that the caller hands over can be called.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from typing import Any, NamedTuple

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
               ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Literal(NamedTuple):
    value: Any


class Write(NamedTuple):
    value: ast.expr | Literal


class Loop(NamedTuple):
    name: str
    items: ast.expr | Literal
    body: list


class Choice(NamedTuple):
    condition: ast.expr | Literal
    body: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Output:
    """Rendered text in pieces, and the marked spans in it, counted in code points."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"can't read the expression {source.strip()!r}") from error


class _Parser:
    """Builds the tree of a template from its texts and tags."""

    def __init__(self, template: str) -> None:
        self.parts, at = [], 0
        for tag in TAG.finditer(template):
            self.parts += [("text", template[at:tag.start()]), ("write", tag[1]) if tag[2] is None else ("tag", tag[2].strip())]
            at = tag.end()
        self.parts.append(("text", template[at:]))
        self.parts.reverse()

    def body(self, *closing: str) -> tuple[list, str]:
        """Nodes up to one of the closing tags, and that tag."""
        nodes: list = []
        while self.parts:
            kind, content = self.parts.pop()
            word, _, rest = content.partition(" ")
            if kind == "text":
                nodes.append(Write(Literal(content)))
            elif kind == "write":
                nodes.append(Write(_expression(content)))
            elif word in closing:
                return nodes, content
            elif word == "for" and (found := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                nodes.append(Loop(found[1], _expression(found[2]), self.body("endfor")[0]))
            elif word == "if":
                nodes.append(self.choice(rest))
            elif content == "generation":
                nodes.append(Generation(self.body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {content!r}")
        if closing:
            raise TemplateError(f"{' or '.join(closing)} is missing")
        return nodes, ""

    def choice(self, condition: str) -> Choice:
        body, end = self.body("elif", "else", "endif")
        if end.startswith("elif"):
            return Choice(_expression(condition), body, [self.choice(end[4:])])
        return Choice(_expression(condition), body, self.body("endif")[0] if end == "else" else [])


def parse(template: str) -> list:
    """The syntax tree of a template."""
    return _Parser(template).body()[0]


class _Compiler:
    """Turns trees into functions of the variables; parts without variables are computed once."""

    def __init__(self, filters: dict[str, Callable[[Any], Any]]) -> None:
        self.filters = filters

    def value(self, node: ast.expr | Literal) -> Literal | Callable[[dict], Any]:
        match node:
            case Literal():
                return node
            case ast.Constant(value=str() | int() | float() | None as value):
                return Literal(value)
            case ast.Name(id=name):
                return lambda scope: scope[name]
            case ast.Attribute(value=of, attr=name):
                return self.applied(lambda record: dict.__getitem__(record, name), of)
            case ast.BinOp(left=of, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return self.applied(self.filters[name], of)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return self.applied(operator.add, left, right)
            case ast.UnaryOp(op=ast.Not(), operand=of):
                return self.applied(operator.not_, of)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                return self.applied(COMPARISONS[type(op)], left, right)
            case ast.BoolOp(op=op, values=[first, *rest]):
                rest = rest[0] if len(rest) == 1 else ast.BoolOp(op, rest)
                return self.chosen(first, *((rest, first) if isinstance(op, ast.And) else (first, rest)))
            case ast.IfExp(test=test, body=body, orelse=otherwise):
                return self.chosen(test, body, otherwise)
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    def applied(self, function: Callable, *operands: ast.expr) -> Literal | Callable[[dict], Any]:
        values = [self.value(operand) for operand in operands]
        if all(isinstance(value, Literal) for value in values):
            return Literal(function(*(value.value for value in values)))
        getters = [_getter(value) for value in values]
        if len(getters) == 1:
            only = getters[0]
            return lambda scope: function(only(scope))
        return lambda scope: function(*(get(scope) for get in getters))

    def chosen(self, test: ast.expr, body: ast.expr, otherwise: ast.expr) -> Literal | Callable[[dict], Any]:
        test = self.value(test)
        if isinstance(test, Literal):
            return self.value(body if test.value else otherwise)
        body, otherwise = _getter(self.value(body)), _getter(self.value(otherwise))
        return lambda scope: body(scope) if test(scope) else otherwise(scope)

    def folded(self, nodes: list) -> list:
        """The nodes with their values compiled, without dead branches, and with neighbouring texts joined."""
        out: list = []
        for node in nodes:
            match node:
                case Write(value=value):
                    node = Write(self.value(value))
                case Choice(condition=condition, body=body, otherwise=otherwise):
                    condition = self.value(condition)
                    if isinstance(condition, Literal):
                        out += self.folded(body if condition.value else otherwise)
                        continue
                    node = Choice(condition, body, otherwise)
            out.append(node)
        joined: list = []
        for node in out:
            if isinstance(node, Write) and isinstance(node.value, Literal):
                text = _text(node.value.value)
                if joined and isinstance(joined[-1], Write) and isinstance(joined[-1].value, Literal):
                    text = joined.pop().value.value + text
                node = Write(Literal(text))
            joined.append(node)
        return [node for node in joined if node != Write(Literal(""))]

    def body(self, nodes: list) -> Callable[[dict, Output], None]:
        steps = [self.step(node) for node in self.folded(nodes)]

        def run(scope: dict, out: Output) -> None:
            for step in steps:
                step(scope, out)
        return steps[0] if len(steps) == 1 else run

    def step(self, node) -> Callable[[dict, Output], None]:
        match node:
            case Write(value=Literal(value=text)):
                return lambda scope, out: out.write(text)
            case Write(value=get):
                return lambda scope, out: out.write(_text(get(scope)))
            case Choice(condition=test, body=body, otherwise=otherwise):
                body, otherwise = self.body(body), self.body(otherwise)
                return lambda scope, out: body(scope, out) if test(scope) else otherwise(scope, out)
            case Generation(body=body):
                return _marking(self.body(body))
            case Loop(name=name, items=items, body=body):
                return _repeating(name, _getter(self.value(items)), self.body(body))
        raise TemplateError(f"unknown node {node!r}")


def _getter(value: Literal | Callable[[dict], Any]) -> Callable[[dict], Any]:
    return (lambda scope: value.value) if isinstance(value, Literal) else value


def _text(value: Any) -> str:
    return value if isinstance(value, str) else "" if value is None else str(value)


def _marking(body: Callable[[dict, Output], None]) -> Callable[[dict, Output], None]:
    def run(scope: dict, out: Output) -> None:
        start = out.length
        body(scope, out)
        out.marked.append((start, out.length))
    return run


def _repeating(name: str, items: Callable[[dict], Any], body: Callable[[dict, Output], None]) -> Callable[[dict, Output], None]:
    def run(scope: dict, out: Output) -> None:
        found = items(scope)
        for k, item in enumerate(found):
            body({**scope, name: item, "first": k == 0, "last": k == len(found) - 1}, out)
    return run


def compile_template(template: str, filters: dict[str, Callable[[Any], Any]]) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to the rendered text and its marked spans."""
    body = _Compiler(filters).body(parse(template))

    def render(variables: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(variables, out)
        return "".join(out.pieces), out.marked
    return render
