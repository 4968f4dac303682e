"""CSV options under which every text comes back as it was written.

Quotes are doubled, outer spaces and line breaks are kept, NULL is an empty
field and an empty text is a quoted one. Reading allows line breaks in fields,
so a file is read by one task; write large data to many files.
"""

_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

CSV_WRITE = {**_TEXT, "nullValue": "", "emptyValue": '""'}
# Empty fields read as the NULL marker, which no text holds; quoted ones as empty text.
CSV_READ = {**_TEXT, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}
