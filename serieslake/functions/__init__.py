"""Column expressions used by the operators and plans (all JVM-side except the JSON gate)."""
