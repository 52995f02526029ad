"""Schema definitions for parsing text and JSON records."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingferry.functions.accessions import parse_accession
from filingferry.functions.dates import parse_date
from filingferry.functions.json_values import has_json_type, json_number
from filingferry.functions.numbers import parse_unsigned_integer
from filingferry.functions.text import extract_full_match

INTEGER_KINDS = ("accession", "bigint", "int")
_TEXT_KINDS = ("string", "date", "timestamp")


@dataclass(frozen=True)
class Field:
    """Mapping from a source field to an output column, with its parsing rules.

    ``kind`` is a Spark type name, or ``'accession'`` for an accession number in any format.
    ``bigint`` and ``int`` hold ids and counts, so they accept only digits unless ``signed``. A
    record missing a ``required`` field is invalid, and a ``quoted`` field must be a JSON string.
    """

    name: str
    column: str
    kind: str
    required: bool = False
    quoted: bool = False
    signed: bool = False

    def from_text(self, text: Column) -> Column:
        """Parse a string column to this field's type; return null if invalid."""
        if self.kind == "accession":
            return parse_accession(text)
        if self.kind in INTEGER_KINDS and self.signed:
            return extract_full_match(text, "-?[0-9]+").try_cast(self.kind)
        if self.kind in INTEGER_KINDS:
            return parse_unsigned_integer(text, self.kind)
        return parse_date(text) if self.kind == "date" else text.try_cast(self.kind)

    def from_json(self, value: Column) -> Column:
        """Convert a variant to this field's type; null if invalid or of the wrong JSON type."""
        from_string = F.when(
            has_json_type(value, "string"), self.from_text(value.cast("string"))
        )
        if self.quoted or self.kind in _TEXT_KINDS:
            return from_string
        if self.kind in INTEGER_KINDS:
            from_integer = self._from_integer(value)
            return F.when(has_json_type(value, "integer"), from_integer).otherwise(
                from_string
            )
        if self.kind.startswith(("decimal", "double", "float")):
            return json_number(value, self.kind)
        return value.try_cast(self.kind)

    def _from_integer(self, value: Column) -> Column:
        """Convert a JSON integer like :meth:`from_text`, ignoring an accession's minus sign."""
        is_accession = self.kind == "accession"
        number = value.try_cast("bigint" if is_accession else self.kind)
        if is_accession:
            return F.when(number >= 0, number).otherwise(
                F.try_subtract(F.lit(0), number)
            )
        return number if self.signed else F.when(number >= 0, number)


# Filings index schema, using the service's field names.
FILING_FIELDS = (
    Field("accessionNumber", "accession_number", "accession"),
    Field("cik", "cik", "bigint"),
    Field("submissionType", "submission_type", "string"),
    Field("filingDate", "filing_date", "date"),
    Field("containsXBRL", "contains_xbrl", "int"),
)

# Signed version for live queries, which return the index's numbers as is, including negatives.
INDEX_FIELDS = tuple(replace(field, signed=True) for field in FILING_FIELDS)
