"""Table definitions: columns, validation rules, keys and storage layout."""
