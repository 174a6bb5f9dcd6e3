"""Parse strings into typed values. Malformed input becomes null instead of failing the job.

Text exports follow a strict grammar. Spreadsheet cells also allow scientific notation and serial dates, because
that is how a workbook stores numbers and dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislecast.functions.numbers import finite_or_null

# Each pattern matches a whole cell. They are anchored with \z because $ would accept a trailing newline.
WHOLE_NUMBER = r"^(-?[0-9]+)(?:\.0+)?\z"
DECIMAL_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?\z"
SCIENTIFIC_NUMBER = r"^[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]{1,3})?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_AND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
MONTH_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Spreadsheet serial dates count days from 1899-12-30; these are 0001-01-01, 1970-01-01 and 10000-01-01.
FIRST_SERIAL = -693_593
UNIX_EPOCH_SERIAL = 25_569
END_SERIAL = 2_958_466


def parse_export_text(text: Column, data_type: str) -> Column:
    """Parse a text export field as a date, double or integer type, ignoring surrounding spaces."""
    text = F.trim(text)
    if data_type == "date":
        return _parse_calendar_date(
            F.when(
                text.rlike(ISO_DATE_AND_TIME), F.substring(text, 1, len("yyyy-mm-dd"))
            ).when(
                text.rlike(MONTH_FIRST_DATE),
                F.regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2"),
            )
        )
    if data_type == "double":
        return parse_plain_number(text)
    return F.when(
        text.rlike(WHOLE_NUMBER), F.substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_sheet_cell(text: Column, data_type: str) -> Column:
    """Parse a spreadsheet cell as a string, date, double or integer type. Strings are returned unchanged."""
    if data_type == "string":
        return text
    text = F.trim(text)
    if data_type == "date":
        serial = _parse_double(text, SCIENTIFIC_NUMBER)
        return F.when(text.rlike(ISO_DATE), _parse_calendar_date(text)).otherwise(
            _parse_serial_date(serial)
        )
    if data_type == "double":
        return _parse_double(text, SCIENTIFIC_NUMBER)
    # Use a decimal because a double would lose precision on 64-bit product codes.
    decimal_value = text.try_cast("decimal(38,18)")
    return F.when(
        text.rlike(WHOLE_NUMBER), F.substring_index(text, ".", 1).try_cast(data_type)
    ).when(
        text.rlike(SCIENTIFIC_NUMBER) & (decimal_value % 1 == 0),
        decimal_value.try_cast(data_type),
    )


def parse_plain_number(text: Column) -> Column:
    """Parse a decimal string with no spaces or exponent as a double."""
    return _parse_double(text, DECIMAL_NUMBER)


def _parse_double(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), finite_or_null(text.try_cast("double")))


def _parse_calendar_date(year_month_day: Column) -> Column:
    """Cast to date, rejecting year 0, which Spark accepts but is not a valid calendar year."""
    return F.when(~year_month_day.startswith("0000"), year_month_day.try_cast("date"))


def _parse_serial_date(serial: Column) -> Column:
    epoch_day = (F.floor(serial) - UNIX_EPOCH_SERIAL).cast("int")
    return F.when(
        (serial >= FIRST_SERIAL) & (serial < END_SERIAL),
        F.date_from_unix_date(epoch_day),
    )
