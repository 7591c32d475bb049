"""URL parsing and canonicalization. Only absolute URLs have components and a canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
)

_URL_PATTERN = (
    r"^\s*<?[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#>\s]+)([^?#>]*)\??([^#>]*)"
)
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|gclid|fbclid)="


def url_host(url: Column) -> Column:
    """Return the lowercase host without `www.` or a default port, or null if there is no host."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    return nullif(regexp_replace(host, r"^www\.|\.?(?::80|:443)?$", ""), lit(""))


def url_path(url: Column) -> Column:
    """Return the path and sorted query, without repeated or trailing slashes or tracking parameters."""
    path = regexp_replace(
        trim(regexp_extract(url, _URL_PATTERN, 2)), r"/\.?(?=/|$)", ""
    )
    parameters = F.filter(
        split(trim(regexp_extract(url, _URL_PATTERN, 3)), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = array_join(sort_array(parameters), "&")
    return rtrim(concat(path, lit("?"), query), lit("?"))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, dropping the scheme and fragment as web archives do."""
    return concat(url_host(url), url_path(url))
