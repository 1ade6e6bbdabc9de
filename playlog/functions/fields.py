"""Fields cut out of URLs, packed client ids and service groups, as native column expressions.

Each rule looks for its fixed marker and takes the text after or before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of the platform's URLs, and the message of failures without a client.
LOOKUP = "/srm/NC_SAGEM/vsLookup/"
SETUP_HOST = "rtsp://localhost:8184"
PLAYER_ASSET = "AssetId="
DEFINITION = "?definition"
CHANNEL = "?SDV="
MISSING_CLIENT = "Missing client information"
GATEWAY_END = "_U"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def after(text: Column, marker: str) -> Column:
    """What follows the first ``marker``; null without one."""
    at = F.locate(marker, text)
    return F.when(at > 0, F.substring(text, at + len(marker), F.length(text)))


def before(text: Column, marker: str) -> Column:
    """What precedes the first ``marker`` that does not begin the text; null without one."""
    at = F.locate(marker, text, 2)
    return F.when(at > 0, F.substring(text, F.lit(1), at - 1))


def _or_empty(value: Column, source: Column) -> Column:
    """'' where a rule finds nothing, null where there is no text to search."""
    return F.when(source.isNotNull(), F.coalesce(value, F.lit("")))


def lookup_content_name(url: Column | str) -> Column:
    return _or_empty(before(after(_c(url), LOOKUP), "/"), _c(url))


def _lookup_client(url: Column | str) -> Column:
    """``<nit>.<card>``, the first path part after the asset that begins with digits and a dot."""
    path = after(_c(url), LOOKUP)
    at = F.regexp_instr(F.substring(path, F.lit(2), F.length(path)), F.lit("/[0-9]+[.]"))
    return F.when(at > 0, F.substring(path, at + 2, F.length(path)))


def lookup_nit(url: Column | str) -> Column:
    return before(_lookup_client(url), ".")


def lookup_card(url: Column | str) -> Column:
    return after(_lookup_client(url), ".")


def setup_card(client_id_reverse: Column | str) -> Column:
    """The card of ``<nit>.<group>.<card>``, where network and group are digits."""
    c = _c(client_id_reverse)
    at = F.regexp_instr(c, F.lit("[0-9][.][0-9]+[.]"))
    return F.when(at > 0, after(F.substring(c, at + 2, F.length(c)), "."))


def _asset(path: Column) -> Column:
    return F.coalesce(before(path, DEFINITION), path)


def setup_content_name(url: Column | str) -> Column:
    return _or_empty(_asset(after(_c(url), SETUP_HOST + "/")), _c(url))


def player_content_name(url: Column | str) -> Column:
    u = _c(url)
    return after(F.substring(u, F.lit(2), F.length(u)), PLAYER_ASSET)


def client_card(client_id: Column | str) -> Column:
    """The card of ``<card>.<box id>``; the whole id when it has no such form."""
    return F.coalesce(before(_c(client_id), "."), _c(client_id))


def tuning_content_name(url: Column | str) -> Column:
    """The channel after ``?SDV=`` or the asset of an ``rtsp://<host>/`` URL; '' for any other."""
    host = after(_c(url), "rtsp://")
    path = after(F.substring(host, F.lit(2), F.length(host)), "/")
    return F.coalesce(F.when(F.startswith(path, F.lit(CHANNEL)), after(path, CHANNEL)).otherwise(_asset(path)), F.lit(""))


def tuning_card(message: Column | str, url: Column | str, client_id: Column | str) -> Column:
    m, u, c = _c(message), _c(url), _c(client_id)
    chosen = F.when(u.contains(SETUP_HOST), setup_card(c)).otherwise(before(c, "."))
    return (F.when(m.isNull(), F.lit(""))
            .when(m == MISSING_CLIENT, F.lit("unknown"))
            .when(u.isNull() | c.isNull(), F.lit(None).cast("string"))
            .otherwise(F.coalesce(chosen, F.lit(""))))


# <card>.<network id><3-digit service group><2 digits>, as switched-channel tunes pack it.
SDV_CLIENT = r"(.+?)\.([0-9]+)([0-9]{3})([0-9]{2})"


def _sdv_part(client_id: Column | str, part: int) -> Column:
    c = _c(client_id)
    return F.when(c.rlike(SDV_CLIENT), F.regexp_extract(c, SDV_CLIENT, part)).otherwise(c)


def sdv_card(client_id: Column | str) -> Column:
    """The card of a packed client id, or all of an id in another form."""
    return _sdv_part(client_id, 1)


def sdv_nit(client_id: Column | str) -> Column:
    return _sdv_part(client_id, 2)


def sdv_service_group(client_id: Column | str) -> Column:
    return _sdv_part(client_id, 3)


def gateway_id(service_group: Column | str) -> Column:
    """Service group through its first '_U' that has something before it; '' when there is none, null for null."""
    return _or_empty(F.concat(before(_c(service_group), GATEWAY_END), F.lit(GATEWAY_END)), _c(service_group))


def whole_number(text: Column | str) -> Column:
    """Text read as a whole number (optional sign, digits only); null otherwise."""
    t = _c(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def bitrate_value(text: Column | str) -> Column:
    """Bitrate as a long; 0 when null or not a whole number."""
    return F.coalesce(whole_number(text), F.lit(0).cast("long"))


def advert_flag(content_name: Column | str, marker: str = "PUB") -> Column:
    """'true' when the name contains the advert marker anywhere, else 'false' (also for null)."""
    return F.when(_c(content_name).contains(marker), F.lit("true")).otherwise(F.lit("false"))
