"""Control table, processing requests and run history."""
