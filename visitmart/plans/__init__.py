"""End-to-end jobs over the visit tables and the stored mart."""
