"""Values that fix the meaning of stored data.

These must stay stable: they are written into dimension rows and used to read
them back.
"""

import datetime

# End bound of an open (current) dimension version, and the first instant a
# change may not carry: 2030-12-30 00:00:00, without time zone.
OPEN_END = datetime.datetime(2030, 12, 30, 0, 0, 0)

# Calendar span of the date dimension, both days included.
CALENDAR_START = datetime.date(2012, 6, 1)
CALENDAR_END = datetime.date(2030, 12, 30)

# Change operation codes of the capture log.
OP_DELETE = 1
OP_INSERT = 2
OP_BEFORE = 3
OP_AFTER = 4
VALID_OPERATIONS = (OP_DELETE, OP_INSERT, OP_BEFORE, OP_AFTER)
