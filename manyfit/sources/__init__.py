"""Readers and writers for keyed tables, CSV directory trees and prediction files."""
