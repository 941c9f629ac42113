"""Column names shared by every job.

The six counters form the feature vector, always in this slot order. Raw flow log files name
their columns with the meter's ``name:number`` convention; the suffix is part of the name.
"""

# The feature vector, slot 0 to 5: client packets, server packets, client unique payload bytes,
# server unique payload bytes, client data packets, server data packets.
FEATURES = ("c_pkts_all", "s_pkts_all", "c_bytes_uniq", "s_bytes_uniq", "c_pkts_data", "s_pkts_data")

# The same six counters as raw log headers name them, in slot order.
RAW_FEATURES = (
    "c_pkts_all:3",
    "s_pkts_all:17",
    "c_bytes_uniq:7",
    "s_bytes_uniq:21",
    "c_pkts_data:8",
    "s_pkts_data:22",
)

# Raw log header of the TLS server name, the label.
RAW_LABEL = "c_tls_SNI:116"

# Raw log headers of the first and last packet times, milliseconds since the epoch.
RAW_FIRST = "first:29"
RAW_LAST = "last:30"

# Every header line of a flow log starts with this column name.
HEADER_PREFIX = "c_ack_cnt"

# Label column of typed flow tables.
LABEL = "c_tls_sni"

# Class id of the catch-all class for names outside the vocabulary.
OTHER = 0

# Seed of the reproducible per-row draws.
DEFAULT_SEED = 42
