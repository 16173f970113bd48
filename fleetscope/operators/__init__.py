"""DataFrame operators: snapshot split, child explosion, latest rows and counting."""
