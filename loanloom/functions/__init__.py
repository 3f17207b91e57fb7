"""Column expressions. All are built-ins and give the same result with ANSI mode on or off."""
