"""Extract URL components with string operations, as browsers send many URLs that parsers reject."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index, try_url_decode, when

from tagloom.functions.text import ascii_lower

# Well-formed UTF-8 byte sequences (RFC 3629) in percent-encoded form.
_CONTINUATION_BYTE_PATTERN = "(?:%[89AB][0-9A-F])"
_ENCODED_CHAR_PATTERNS = (
    "%[0-7][0-9A-F]",
    f"%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE_PATTERN}",
    f"%E0%[AB][0-9A-F]{_CONTINUATION_BYTE_PATTERN}",
    f"%E[1-9ABCEF]{_CONTINUATION_BYTE_PATTERN}{{2}}",
    f"%ED%[89][0-9A-F]{_CONTINUATION_BYTE_PATTERN}",
    f"%F0%[9AB][0-9A-F]{_CONTINUATION_BYTE_PATTERN}{{2}}",
    f"%F[1-3]{_CONTINUATION_BYTE_PATTERN}{{3}}",
    f"%F4%8[0-9A-F]{_CONTINUATION_BYTE_PATTERN}{{2}}",
)
_DECODABLE_PATTERN = rf"(?i)^(?:[^%]++|{'|'.join(_ENCODED_CHAR_PATTERNS)})*+\z"


def extract_page(url: Column | str) -> Column:
    """Return the URL without its query string or fragment."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host (from the first :// to the next /, ? or #), or '' without ://."""
    return ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_search_phrase(url: Column | str) -> Column:
    """Decode the first ``q`` parameter: '' if absent, null if not valid percent-encoded UTF-8."""
    query_string = regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)
    encoded_phrase = regexp_extract(query_string, "(?:^|&)q=([^&]*+)", 1)
    return when(
        encoded_phrase.rlike(_DECODABLE_PATTERN), try_url_decode(encoded_phrase)
    )
