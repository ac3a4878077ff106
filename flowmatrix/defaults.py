"""Constants that define the traffic report.

Each value is the default of a keyword argument somewhere in the package;
callers override them per call rather than editing this file.
"""

# Rows kept per router-day by the daily aggregation cut, ordered by bytes.
DAILY_TOP_N = 1000

# Largest senders ranked onto the institution axis (pinned ones use up places).
TOP_SENDERS = 40

# Routers sample one packet in this many; counters are multiplied back up once.
SAMPLING_RATE = 100

# Directed cells whose scaled bytes are strictly below this are shown as zero.
MIN_CELL_BYTES = 100 * 1000 * 1000 * 1000

# Axis label that collects every institution not on the axis; it sorts last.
CATCH_ALL = "zz.All Other"

# Leading registry handle such as "ABCD-AS-AP - " or "ABCD-AS ": a capital,
# one or more capitals or hyphens, a space, an optional hyphen, an optional space.
HANDLE_PATTERN = r"^[A-Z][A-Z-]+ -? ?"

# Substrings that mark a registry name as a research or education network.
# Matched against the lower-cased raw name; this is the report's keyword list.
RESEARCH_KEYWORDS = (
    "uni", "research", "foundation", "school", "lab", "institute", "college",
    "cern", "esnet", "supercomputer", "reseau", "telescope",
    "aarnet", "surfnet", "internet2", "geant", "nordunet", "grnet", "janet",
)

# Name used for a registry row whose as_name is missing.
MISSING_NAME = "nan"

# Country part of a label whose registry country is missing.
MISSING_COUNTRY = "__"

# Country codes treated as the home region (Australia, New Zealand).
HOME_COUNTRIES = ("AU", "NZ")

# Root folder of the capture store: <root>/<router>[/ipv4]/nfcapd.YYYYMMDDhhmm
CAPTURE_ROOT = "/srv/netflow"

# Sub-folder a router uses instead of its own folder when it exists.
IPV4_FOLDER = "ipv4"

# Slot of the first five-minute capture file of a day; a day is ready with it.
FIRST_SLOT = "0000"

# Region class used for countries missing from the class table.
DEFAULT_CLASS = "other"
