"""Column expressions used across the operators. All built-in Spark functions except
``xml.xml_children``, the one Arrow-batched Python helper that parses a record."""
