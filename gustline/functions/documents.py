"""Request URLs and response parsing for the weather API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.json_text import parse_object
from gustline.schemas import DOCUMENT_FIELDS


def build_request_url(city: Column, endpoint: str) -> Column:
    """Build the URL for a city's current weather. The city is form-encoded without normalising."""
    return F.concat(F.lit(f"{endpoint}?q="), F.url_encode(city))


def parse_document(body: Column) -> Column:
    """Parse the full response body, returning null unless it is one complete JSON object."""
    return parse_object(body, DOCUMENT_FIELDS)


def parse_current(body: Column, *field_names: str) -> Column:
    """Parse the given fields of the response's ``current`` object, skipping all others."""
    selected_fields = {name: DOCUMENT_FIELDS["current"][name] for name in field_names}
    return parse_object(body, {"current": selected_fields})["current"]


def extract_wind_mph(body: Column) -> Column:
    """Extract the wind speed from a response, returning null if it is missing or not numeric."""
    return parse_current(body, "wind_mph")["wind_mph"]
