"""Statically validates that a SQL string is a read-only query over the published tables.

Validation uses Spark's own parser, so it sees exactly what Spark would run. This is the only
module that inspects parsed logical plans.
"""

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from linkdrift.errors import QueryRejectedError
from linkdrift.schema import PUBLISHED_TABLES

# Built-in functions that call arbitrary Java methods or open a file named in an argument.
FORBIDDEN_FUNCTIONS = frozenset(
    {"reflect", "try_reflect", "java_method", "from_protobuf", "to_protobuf"}
)

# Built-in functions whose options can reference a file, mapped to the zero-based index of the options argument.
OPTIONS_ARGUMENT_INDEX = {
    "from_xml": 2,
    "schema_of_xml": 1,
    "from_avro": 2,
    "schema_of_avro": 1,
}

# Lowercase allowlist of those functions' options that only affect parsing. Any other option is rejected.
ALLOWED_OPTIONS = frozenset(
    "attributeprefix columnnameofcorruptrecord dateformat datetimerebasemode excludeattribute ignorenamespace "
    "ignoresurroundingspaces inferschema locale mode nullvalue prefersdecimal rowtag timestampformat "
    "timestampntzformat timezone valuetag wildcardcolname".split()
)

# Allowed table-valued functions: those that generate rows only from their arguments.
TABLE_FUNCTIONS = frozenset(
    "explode explode_outer inline inline_outer json_tuple posexplode posexplode_outer range stack variant_explode "
    "variant_explode_outer".split()
)

# Common plan nodes that contain no table references or function calls. Skipping them is only an optimization.
_SKIPPED_NODE_TYPES = frozenset(
    {"Literal", "UnresolvedAttribute", "ExprId", "AliasIdentifier", "Nil$", "None$"}
)

type Scope = frozenset[str]


class SelectValidator:
    """Accepts a single query that reads only `tables` and its own CTEs, and calls no external code at any depth.

    A SELECT clause is required: Spark's shorthands `VALUES ...`, `TABLE page` and `FROM page` are rejected.
    """

    def __init__(self, spark: SparkSession, tables: Collection[str] = PUBLISHED_TABLES):
        self._spark = spark
        self._tables = tables
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        self._collection = spark._jvm.java.lang.Class.forName(
            "scala.collection.Iterable"
        )
        self._record = spark._jvm.java.lang.Class.forName("scala.Product")
        self._harmless_functions: set[tuple[str, ...]] = set()

    def check(self, sql_text: str | None) -> set[str]:
        """Return the tables that the query reads, or raise `QueryRejectedError`."""
        referenced_tables, node_types = set(), set()
        stack: list[tuple[JavaObject, Scope]] = [(self._parse(sql_text), frozenset())]
        while stack:
            node, scope = stack.pop()
            match node.getClass().getSimpleName():
                case "UnresolvedWith":
                    stack.extend(self._with_scopes(node, scope))
                case "UnresolvedRelation":
                    referenced_tables |= self._check_table(
                        _normalize_identifier(node.multipartIdentifier()), scope
                    )
                case "PlanWithUnresolvedIdentifier":
                    stack.append(
                        (
                            self._spell_out(node, node.planBuilder(), node.children()),
                            scope,
                        )
                    )
                case "ExpressionWithUnresolvedIdentifier":
                    stack.append(
                        (
                            self._spell_out(
                                node, node.exprBuilder(), node.otherExprs()
                            ),
                            scope,
                        )
                    )
                case "ScriptTransformation":
                    raise QueryRejectedError("runs an outside program")
                case node_type if node_type not in _SKIPPED_NODE_TYPES:
                    node_types.add(node_type)
                    self._check_call(node_type, node)
                    stack.extend((member, scope) for member in self._members(node))
        if node_types.isdisjoint({"Project", "Aggregate"}):
            raise QueryRejectedError("only SELECT queries are allowed")
        return referenced_tables

    def refusal(self, sql_text: str | None) -> str | None:
        """Return the rejection reason, or None if the query is allowed."""
        try:
            self.check(sql_text)
        except QueryRejectedError as error:
            return str(error)
        return None

    def _parse(self, sql_text: str | None) -> JavaObject:
        if not sql_text or not sql_text.strip():
            raise QueryRejectedError("empty text")
        # Queries run with variable substitution disabled, so it must not affect parsing here either.
        sql_text = sql_text.replace("${", "$ {")
        try:
            plan = self._parser.parsePlan(sql_text)
        except (PySparkException, Py4JJavaError) as error:
            raise QueryRejectedError("not exactly one valid statement") from error
        # The query grammar rejects writes and commands at any depth, but also rejects a trailing semicolon.
        # In a single statement all other semicolons are inside quotes or comments, so replacing them is safe.
        try:
            self._parser.parseQuery(sql_text.replace(";", " "))
        except (PySparkException, Py4JJavaError) as error:
            raise QueryRejectedError("only SELECT queries are allowed") from error
        return plan

    def _members(self, node: JavaObject) -> list[JavaObject]:
        """Return all of a node's JVM fields or elements, since `children` omits named windows and subqueries."""
        if self._collection.isInstance(node):
            members = _iterate_jvm(node.iterator())
        elif self._record.isInstance(node):
            members = _iterate_jvm(node.productIterator())
        else:
            return []
        return [member for member in members if isinstance(member, JavaObject)]

    @staticmethod
    def _with_scopes(
        clause: JavaObject, scope: Scope
    ) -> Iterator[tuple[JavaObject, Scope]]:
        """Yield each query of a WITH clause together with the CTE names in scope for it."""
        for cte in _iterate_jvm(clause.cteRelations().iterator()):
            extended_scope = scope | {cte._1().lower()}
            yield cte._2(), extended_scope if clause.allowRecursion() else scope
            scope = extended_scope
        yield clause.child(), scope

    def _spell_out(
        self, clause: JavaObject, builder: JavaObject, arguments: JavaObject
    ) -> JavaObject:
        """Expand an IDENTIFIER clause into the equivalent plan or expression."""
        name = _require_string_literal(clause.identifierExpr())
        try:
            return builder.apply(self._parser.parseMultipartIdentifier(name), arguments)
        except (PySparkException, Py4JJavaError) as error:
            raise QueryRejectedError("IDENTIFIER holds no valid name") from error

    def _check_table(self, name: tuple[str, ...], scope: Scope) -> set[str]:
        if len(name) == 1 and name[0] in scope:
            return set()
        if len(name) == 1 and name[0] in self._tables:
            return set(name)
        raise QueryRejectedError(
            f"reads {'.'.join(name)}, which is not a published table"
        )

    def _check_call(self, node_type: str, node: JavaObject) -> None:
        match node_type:
            case "UnresolvedFunction":
                name = _normalize_identifier(node.nameParts())
                if name[-1] in OPTIONS_ARGUMENT_INDEX:
                    options = list(_iterate_jvm(node.arguments().iterator()))[
                        OPTIONS_ARGUMENT_INDEX[name[-1]] :
                    ]
                    if not all(map(_are_allowed_options, options)):
                        raise QueryRejectedError(
                            f"passes options to {name[-1]} that could make it read a file"
                        )
            case "UnresolvedTableValuedFunction":
                name = _normalize_identifier(node.name())
                if ".".join(name) not in TABLE_FUNCTIONS:
                    raise QueryRejectedError(
                        f"reads from the function {'.'.join(name)}, which is not a published table"
                    )
            case "UnresolvedGenerator":
                name = _normalize_identifier(node.name().nameParts())
            case _:
                return
        if name not in self._harmless_functions:
            if name[-1] in FORBIDDEN_FUNCTIONS or self._is_stored_function(name):
                raise QueryRejectedError(f"calls outside code through {'.'.join(name)}")
            self._harmless_functions.add(name)

    def _is_stored_function(self, name: tuple[str, ...]) -> bool:
        quoted_name = ".".join("`{}`".format(part.replace("`", "``")) for part in name)
        try:
            return not self._spark.catalog.getFunction(quoted_name).isTemporary
        except PySparkException:
            return False


def _iterate_jvm(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


def _normalize_identifier(parts: JavaObject) -> tuple[str, ...]:
    return tuple(part.lower() for part in _iterate_jvm(parts.iterator()))


def _are_allowed_options(options: JavaObject) -> bool:
    """Check that `options` is a `map` call whose keys are all string literals in `ALLOWED_OPTIONS`."""
    if (
        options.getClass().getSimpleName() != "UnresolvedFunction"
        or _normalize_identifier(options.nameParts()) != ("map",)
    ):
        return False
    keys = list(_iterate_jvm(options.arguments().iterator()))[::2]
    return all(_require_string_literal(key).lower() in ALLOWED_OPTIONS for key in keys)


def _require_string_literal(expression: JavaObject) -> str:
    match expression.getClass().getSimpleName():
        case "Literal" if expression.dataType().typeName() == "string":
            return expression.value().toString()
        case "Concat":
            return "".join(
                map(
                    _require_string_literal,
                    _iterate_jvm(expression.children().iterator()),
                )
            )
    raise QueryRejectedError("computes a name, so what it reads cannot be checked")
