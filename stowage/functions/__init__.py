"""Column expressions: text conversion, CSV field encoders and array-literal decoding."""
