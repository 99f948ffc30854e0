"""A small template language for conversations, compiled to Python closures.

``{{ value }}`` writes a value, ``{% for x in list %}``, ``{% if test %}``,
``{% elif test %}`` and ``{% else %}`` steer, and what stands between
``{% generation %}`` and ``{% endgeneration %}`` is marked as the model's own
text. Values are names, their fields (``turn.role``), strings, numbers,
``+``, comparisons, ``and``, ``or``, ``not`` and filters (``turn.text | escape``).
A hyphen inside a tag's bracket (``{%- if x -%}``) removes the white space of the
template on that side.
Anything else is refused when the template is compiled, so that a template can
only read what it is given.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field

TAG = re.compile(r"\{\{-?(.*?)-?\}\}|\{%-?\s*(\w+)\s*(.*?)\s*-?%\}", re.S)
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b, ast.Lt: operator.lt, ast.Gt: operator.gt}


class TemplateError(ValueError):
    pass


@dataclass
class Output:
    """Text written so far, and the (start, end) of each generated part."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass
class Constant:
    value: object


Value = Callable[[dict], object]
Writer = Callable[[dict, Output], None]


def _fold(parts: list, use: Callable) -> Constant | Value:
    """``use`` over evaluated parts: now if all are constants, otherwise whenever the closure is called."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(use(*(p.value for p in parts)))
    calls = [_closure(p) for p in parts]
    return lambda scope: use(*(call(scope) for call in calls))


def _closure(part: Constant | Value) -> Value:
    return (lambda scope, value=part.value: value) if isinstance(part, Constant) else part


class Compiler:
    def __init__(self, filters: dict[str, Callable[[object], object]]):
        self.filters = filters

    def value(self, source: str) -> Constant | Value:
        try:
            return self._value(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"can't read {source!r}") from error

    def _value(self, node: ast.expr) -> Constant | Value:
        match node:
            case ast.Constant(value=str() | int() as value):
                return Constant(value)
            case ast.Name(id=name):
                return lambda scope: scope[name]
            case ast.Attribute(value=of, attr=name):
                return _fold([self._value(of)], lambda row: row[name])
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _fold([self._value(left), self._value(right)], operator.add)
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return _fold([self._value(left)], self.filters[name])
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                return _fold([self._value(left), self._value(right)], COMPARISONS[type(op)])
            case ast.BoolOp(op=op, values=values):
                return _fold([self._value(v) for v in values], lambda *v: all(v) if isinstance(op, ast.And) else any(v))
            case ast.UnaryOp(op=ast.Not(), operand=of):
                return _fold([self._value(of)], operator.not_)
        raise TemplateError(f"{ast.unparse(node)!r} isn't allowed in a template")

    def compile(self, source: str) -> Callable[[dict], Output]:
        tokens, at, trims = [], 0, False
        for tag in [*TAG.finditer(source), None]:
            text = source[at : tag.start()] if tag else source[at:]
            text = text.lstrip() if trims else text
            if tag and tag[0][2] == "-":
                text = text.rstrip()
            tokens += [("text", text)] if text else []
            if tag:
                tokens.append(("value", tag[1]) if tag[1] is not None else (tag[2], tag[3]))
                at, trims = tag.end(), tag[0][-3] == "-"
        write, stopped = self._block(tokens, ())
        if stopped is not None:
            raise TemplateError(f"{stopped[0]!r} has no beginning")

        def render(scope: dict) -> Output:
            out = Output()
            write(scope, out)
            return out

        return render

    def _block(self, tokens: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Writer, tuple[str, str] | None]:
        """Consume tokens up to one of ``ends``; neighbouring constants become one."""
        steps: list[Constant | Writer] = []

        def constant(text: str) -> None:
            if steps and isinstance(steps[-1], Constant):
                steps[-1] = Constant(steps[-1].value + text)
            else:
                steps.append(Constant(text))

        stopped = None
        while tokens:
            kind, source = tokens.pop(0)
            if kind in ends:
                stopped = kind, source
                break
            if kind == "text":
                constant(source)
            elif kind == "value":
                value = self.value(source)
                if isinstance(value, Constant):
                    constant(str(value.value))
                else:
                    steps.append(lambda scope, out, value=value: out.write(str(value(scope))))
            elif kind in ("for", "if", "generation"):
                if (step := getattr(self, f"_{kind}")(tokens, source)) is not None:
                    steps.append(step)
            else:
                raise TemplateError(f"unexpected {kind!r}")
        if ends and stopped is None:
            raise TemplateError(f"{ends[-1]!r} is missing")
        writers = [(lambda scope, out, text=s.value: out.write(text)) if isinstance(s, Constant) else s for s in steps]

        def write(scope: dict, out: Output) -> None:
            for writer in writers:
                writer(scope, out)

        return write, stopped

    def _for(self, tokens: list[tuple[str, str]], source: str) -> Writer:
        name, _, of = source.partition(" in ")
        rows, (body, _) = _closure(self.value(of)), self._block(tokens, ("endfor",))

        def write(scope: dict, out: Output) -> None:
            for row in rows(scope):
                body({**scope, name.strip(): row}, out)

        return write

    def _if(self, tokens: list[tuple[str, str]], source: str) -> Writer | None:
        test, (body, (kind, more)) = self.value(source), self._block(tokens, ("elif", "else", "endif"))
        other = self._if(tokens, more) if kind == "elif" else self._block(tokens, ("endif",))[0] if kind == "else" else None
        if isinstance(test, Constant):
            return body if test.value else other

        def write(scope: dict, out: Output) -> None:
            if test(scope):
                body(scope, out)
            elif other is not None:
                other(scope, out)

        return write

    def _generation(self, tokens: list[tuple[str, str]], _: str) -> Writer:
        body, _ = self._block(tokens, ("endgeneration",))

        def write(scope: dict, out: Output) -> None:
            start = out.length
            body(scope, out)
            out.generated.append((start, out.length))

        return write
