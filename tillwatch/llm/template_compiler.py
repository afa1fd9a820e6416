"""Constant-fold a chat template and compile it into closures.

Templates are sandboxed by construction. They cannot access Python attributes or call arbitrary
functions: field access is a dictionary lookup, and only the operations listed here are allowed.
"""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise

from tillwatch.llm.template_syntax import (
    Apply,
    Assign,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Statement,
    TemplateError,
    Output,
    parse,
)

# A renderer yields (text, is under the loss mask) pairs. After each iteration of an outermost loop
# it yields None to mark a point where the output can be split.
Renderer = Callable[[dict], Iterable[tuple[str, bool] | None]]


def _text(value: object) -> str:
    if value is not None and not isinstance(value, str | int):
        raise TemplateError("Only text and numbers can be written")
    return "" if value is None else str(value)


def _get_item(holder: object, key: object) -> object:
    if isinstance(holder, dict):
        return holder.get(key)
    if isinstance(holder, str | list | tuple) and isinstance(key, int):
        return holder[key] if -len(holder) <= key < len(holder) else None
    raise TemplateError(f"There is no {key!r} in this value")


OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda a, b: operator.index(a) % b,
    "~": lambda a, b: _text(a) + _text(b),
    "in": lambda a, b: a in b,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *items: items,
    "|trim": lambda value: _text(value).strip(),
    "|upper": lambda value: _text(value).upper(),
    "|lower": lambda value: _text(value).lower(),
    "|length": len,
    "|default": lambda value, default: default if value is None else value,
}
# Short-circuit operations: each maps its first operand to the index of the operand to return.
_BRANCH_SELECTORS = {
    "and": lambda condition: 1 if condition else 0,
    "or": lambda condition: 0 if condition else 1,
    "if": lambda condition: 1 if condition else 2,
}


def compile_template(
    source: str, constants: Mapping[str, object], filters: Mapping[str, Callable]
) -> Renderer:
    """Parse ``source``, fold ``constants`` into it and return the compiled renderer.

    Raises:
        TemplateError: If the template is malformed or references an unknown filter.
    """
    operations = OPERATIONS | {
        f"|{name}": function for name, function in filters.items()
    }
    render = _block(
        fold_constants(parse(source), dict(constants), operations),
        operations,
        False,
        False,
    )
    return lambda variables: render(dict(variables))


def fold_constants(
    body: tuple, constants: dict, operations: Mapping = OPERATIONS
) -> tuple[Statement, ...]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal outputs.

    ``constants`` is updated in place to hold the values known after ``body``.
    """
    folded = []
    for statement in body:
        for folded_statement in _fold_statement(statement, constants, operations):
            match folded[-1:], folded_statement:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(Constant(_text(previous) + _text(current)))
                case _:
                    folded.append(folded_statement)
    return tuple(folded)


def _fold_statement(
    statement: Statement, constants: dict, operations: Mapping
) -> tuple:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, constants, operations)),)
        case Generation(body):
            return (Generation(fold_constants(body, constants, operations)),)
        case Assign(name, value):
            value = _fold_expression(value, constants, operations)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            return (Assign(name, value),)
        case Loop(name, items, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            items = _fold_expression(items, constants, operations)
            return (
                Loop(name, items, fold_constants(body, loop_constants, operations)),
            )
    test = _fold_expression(statement.test, constants, operations)
    if isinstance(test, Constant):
        return fold_constants(
            statement.then if test.value else statement.otherwise, constants, operations
        )
    branch_scopes = dict(constants), dict(constants)
    then_body = fold_constants(statement.then, branch_scopes[0], operations)
    branch = Branch(
        test,
        then_body,
        fold_constants(statement.otherwise, branch_scopes[1], operations),
    )
    # A constant that either branch may reassign must become a runtime variable from here on.
    reassigned_names = [
        name
        for name, value in constants.items()
        if any(name not in scope or scope[name] is not value for scope in branch_scopes)
    ]
    return (
        *(Assign(name, Constant(constants.pop(name))) for name in reassigned_names),
        branch,
    )


def _fold_expression(
    expression: Expression, constants: dict, operations: Mapping
) -> Expression:
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(operation, operands):
            operands = tuple(
                _fold_expression(operand, constants, operations) for operand in operands
            )
            is_constant = [isinstance(operand, Constant) for operand in operands]
            if operation in _BRANCH_SELECTORS:
                if is_constant[0]:
                    return operands[_BRANCH_SELECTORS[operation](operands[0].value)]
            elif operation not in operations:
                raise TemplateError(f"There is no filter {operation}")
            elif all(is_constant):
                return Constant(
                    operations[operation](*(operand.value for operand in operands))
                )
            return Apply(operation, operands)
    return expression


def _compile_expression(
    expression: Expression, operations: Mapping
) -> Callable[[dict], object]:
    match expression:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return lambda scope: scope.get(name)
    operands = [
        _compile_expression(operand, operations) for operand in expression.operands
    ]
    if selector := _BRANCH_SELECTORS.get(expression.operation):

        def evaluate_short_circuit(scope: dict) -> object:
            condition = operands[0](scope)
            return (
                operands[index](scope) if (index := selector(condition)) else condition
            )

        return evaluate_short_circuit
    function = operations[expression.operation]
    return lambda scope: function(*[operand(scope) for operand in operands])


def _block(body: tuple, operations: Mapping, masked: bool, in_loop: bool) -> Renderer:
    renderers = [
        _compile_statement(statement, operations, masked, in_loop) for statement in body
    ]
    if len(renderers) == 1:
        return renderers[0]
    return lambda scope: chain.from_iterable(render(scope) for render in renderers)


def _compile_statement(
    statement: Statement, operations: Mapping, masked: bool, in_loop: bool
) -> Renderer:
    match statement:
        case Output(value):
            evaluate_value = _compile_expression(value, operations)
            return lambda scope: ((_text(evaluate_value(scope)), masked),)
        case Generation(body):
            return _block(body, operations, True, in_loop)
        case Branch(test, then_body, else_body):
            evaluate_test = _compile_expression(test, operations)
            render_then, render_else = (
                _block(branch, operations, masked, in_loop)
                for branch in (then_body, else_body)
            )
            return lambda scope: (render_then if evaluate_test(scope) else render_else)(
                scope
            )
        case Assign(name, value):
            return _compile_assignment(name, _compile_expression(value, operations))
    body = _block(statement.body, operations, masked, True)
    return _compile_loop(
        statement.name,
        _compile_expression(statement.items, operations),
        body,
        outermost=not in_loop,
    )


def _compile_assignment(name: str, evaluate_value: Callable) -> Renderer:
    def assign(scope: dict) -> tuple:
        scope[name] = evaluate_value(scope)
        return ()

    return assign


def _compile_loop(
    name: str, evaluate_items: Callable, render_body: Renderer, outermost: bool
) -> Renderer:
    """Compile a loop with one-item lookahead, so ``loop.last`` also works on streamed input."""
    sentinel = object()

    def render_loop(scope: dict) -> Iterator:
        for index, (item, next_item) in enumerate(
            pairwise(chain(evaluate_items(scope) or (), [sentinel]))
        ):
            loop_state = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": next_item is sentinel,
            }
            yield from render_body({**scope, name: item, "loop": loop_state})
            if outermost:
                yield None

    return render_loop
