"""An in-memory product table that applies change log commands one at a time."""

from collections import defaultdict

# Maps each relative update method to its target field and update function.
RELATIVE_UPDATES = {
    "price_percent": ("price", lambda old_value, param: old_value * (1 + param)),
    "quantity_add": ("quantity", lambda old_value, param: old_value + int(param)),
    "quantity_sub": ("quantity", lambda old_value, param: old_value - int(param)),
}


class Shop:
    def __init__(self, products):
        self.by_name = defaultdict(list)
        self.append(products)

    def append(self, products):
        for product in sorted(products, key=lambda row: row["id"]):
            self.by_name[product["name"]].append(product)

    def rows(self):
        return [row for rows in self.by_name.values() for row in rows]

    def apply(self, command):
        """Apply a command. If it writes a null, return the field name or ``"quantity_overflow"``."""
        name, method, param = (command[key] for key in ("name", "method", "param"))
        rows = [] if name is None else self.by_name[name]
        if rows and method == "remove":
            self.by_name[name] = []
        if not rows or method not in ("available", "price_abs", *RELATIVE_UPDATES):
            return None
        if method in RELATIVE_UPDATES:
            field, update_fn = RELATIVE_UPDATES[method]
            old_value = rows[0][field]
            new_value = (
                None
                if old_value is None
                else max(type(old_value)(1), update_fn(old_value, param))
            )
        elif method == "price_abs":
            field, new_value = "price", max(1.0, param)
        else:
            field, new_value = "is_available", int(param)
        overflows = field == "quantity" and new_value is not None and new_value >= 2**63
        new_value = None if overflows else new_value
        self.by_name[name] = [
            {**row, field: new_value, "update_count": row["update_count"] + 1}
            for row in rows
        ]
        return (
            "quantity_overflow" if overflows else field if new_value is None else None
        )

    def apply_all(self, commands):
        for command in commands:
            self.apply(command)
        return self

    def apply_or_roll_back(self, commands):
        """Apply a change log as a transaction. On rollback, return the first failure."""
        snapshot = {
            command["name"]: self.by_name[command["name"]] for command in commands
        }
        for command in commands:
            if field := self.apply(command):
                self.by_name.update(snapshot)
                return {
                    **{key: command[key] for key in ("file_no", "pos", "name")},
                    "field": field,
                }
        return None
