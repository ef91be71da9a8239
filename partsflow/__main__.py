from partsflow.cli import main

main()
